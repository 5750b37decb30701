-- uses: daily_features
SELECT schemecode, nav_date, excess_return, tracking_error, information_ratio FROM daily_features
