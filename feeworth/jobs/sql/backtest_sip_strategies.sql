-- uses: strategy_value_path, strategy_flows as flows, grid_rates
SELECT strategy, round_even(arg_max(portfolio_value, deposit_date), 2) AS final_portfolio_value,
       round_even(any_value(xirr), 4) AS xirr
FROM strategy_value_path JOIN grid_rates ON portfolio = strategy
GROUP BY strategy
