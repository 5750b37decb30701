-- uses: forward_deposits, forward_flows as flows, grid_rates
SELECT model_name, strategy, len(days) AS quarters, final_portfolio_value, xirr
FROM forward_deposits LEFT JOIN grid_rates ON portfolio = strategy || model_name
