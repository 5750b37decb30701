-- uses: prices
WITH ends AS (
    SELECT schemecode, year(nav_date) || 'Q' || quarter(nav_date) AS quarter,
           date_trunc('quarter', nav_date)::DATE AS quarter_start,
           max(nav_date) AS nav_date, arg_max(nav, nav_date) AS nav, count(*) AS price_rows
    FROM prices
    GROUP BY 1, 2, 3
)
SELECT ends.*, ends.nav / nullif(earlier.nav, 0) - 1 AS quarter_return
FROM ends
LEFT JOIN ends AS earlier
  ON earlier.schemecode = ends.schemecode AND earlier.quarter_start + INTERVAL 3 MONTH = ends.quarter_start
