-- uses: daily_features
SELECT *, year(nav_date) || 'Q' || quarter(nav_date) AS quarter
FROM daily_features
QUALIFY row_number() OVER (PARTITION BY schemecode, date_trunc('quarter', nav_date) ORDER BY earlier_rows DESC) = 1
