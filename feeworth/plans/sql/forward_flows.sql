-- uses: forward_deposits
SELECT strategy || model_name AS portfolio, unnest(days) AS flow_date, -15000 AS amount FROM forward_deposits
UNION ALL
SELECT strategy || model_name, (days[-1] + INTERVAL 3 MONTH)::DATE - 1, final_portfolio_value FROM forward_deposits
