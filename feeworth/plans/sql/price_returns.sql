-- uses: prices
SELECT *, nav / nullif(lag(nav) OVER (PARTITION BY schemecode ORDER BY nav_date), 0) - 1 AS daily_return
FROM prices
