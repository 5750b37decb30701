-- uses: price_returns
WITH recent AS (
    SELECT * FROM price_returns QUALIFY row_number() OVER (PARTITION BY schemecode ORDER BY nav_date DESC) <= 252
)
SELECT schemecode, max(nav_date) AS nav_date, arg_max(nav, nav_date) AS nav,
       if(count(daily_return) = 252, avg(daily_return), NULL) AS mean_return,
       CASE WHEN count(daily_return) < 252 THEN NULL
            WHEN min(daily_return) = max(daily_return) THEN 0
            ELSE stddev_samp(daily_return) END AS volatility,
       (mean_return - 0.06::DOUBLE / 252) / nullif(volatility, 0) AS sharpe
FROM recent
GROUP BY schemecode
