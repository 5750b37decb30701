-- uses: prices
SELECT schemecode, year(nav_date) || 'Q' || quarter(nav_date) AS quarter, nav_date, record_id, nav
FROM prices
QUALIFY row_number() OVER (PARTITION BY schemecode, date_trunc('quarter', nav_date) ORDER BY nav_date DESC) = 1
