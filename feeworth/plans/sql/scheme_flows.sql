-- uses: scheme_deposits
SELECT scaling || schemecode AS portfolio, unnest(days) AS flow_date, -15000 AS amount FROM scheme_deposits
UNION ALL
SELECT scaling || schemecode, days[-1], final_portfolio_value FROM scheme_deposits
