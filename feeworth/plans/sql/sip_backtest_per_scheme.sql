-- uses: scheme_deposits, scheme_flows as flows, grid_rates
SELECT schemecode, scaling, len(days) AS quarters, final_portfolio_value, xirr
FROM scheme_deposits LEFT JOIN grid_rates ON portfolio = scaling || schemecode
