-- uses: daily_features
SELECT schemecode, nav_date, base_date, momentum_90d FROM daily_features
