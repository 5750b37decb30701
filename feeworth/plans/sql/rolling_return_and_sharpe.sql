-- uses: daily_features
SELECT schemecode, nav_date, rolling_252d_return, rolling_volatility, rolling_sharpe FROM daily_features
