-- uses: prices
WITH marked AS (
    SELECT *, coalesce(nav < max(nav) OVER series, false) AS is_below, lead(nav_date) OVER series AS next_date
    FROM prices
    WHERE nav > 0
    WINDOW series AS (PARTITION BY schemecode ORDER BY nav_date)
), runs AS (
    SELECT *, count(*) FILTER (NOT is_below) OVER (PARTITION BY schemecode ORDER BY nav_date) AS run FROM marked
)
SELECT schemecode, min(nav_date) AS peak_date, max(nav) AS peak_nav, count(*) - 1 AS prices_below,
       first(nav_date ORDER BY nav, nav_date) AS trough_date, min(nav) AS trough_nav, 1 - min(nav) / max(nav) AS depth,
       last(next_date ORDER BY nav_date) AS recovery_date,
       (coalesce(recovery_date, max(nav_date)) - peak_date)::INT AS duration_days
FROM runs
GROUP BY schemecode, run
HAVING count(*) > 1
