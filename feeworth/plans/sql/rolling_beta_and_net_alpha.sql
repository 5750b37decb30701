-- uses: daily_features
SELECT schemecode, nav_date, beta, alpha, net_alpha FROM daily_features
