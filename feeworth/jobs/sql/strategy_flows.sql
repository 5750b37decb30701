-- uses: strategy_value_path
SELECT strategy AS portfolio, deposit_date AS flow_date, -15000 AS amount FROM strategy_value_path
UNION ALL
SELECT strategy, max(deposit_date), arg_max(portfolio_value, deposit_date) FROM strategy_value_path GROUP BY strategy
