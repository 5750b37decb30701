-- uses: stream_plan_price_ratio
SELECT regular_code, direct_code, count(*) AS shared_dates, min(nav_date) AS first_date, max(nav_date) AS last_date,
       arg_max(regular_nav, nav_date) / arg_min(regular_nav, nav_date) AS regular_growth,
       arg_max(direct_nav, nav_date) / arg_min(direct_nav, nav_date) AS direct_growth,
       pow(direct_growth / regular_growth, 365 / (last_date - first_date)) - 1 AS annual_drag
FROM stream_plan_price_ratio
WHERE regular_nav > 0 AND direct_nav > 0
GROUP BY regular_code, direct_code
HAVING count(*) >= 2
