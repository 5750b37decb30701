-- uses: prices, trading_days
SELECT schemecode, count(*) AS price_rows, count(trade_date) AS matched_rows,
       count(*) - count(trade_date) AS lost_rows,
       count(*) FILTER (previous_price <> previous_day) AS misaligned_rows,
       count(trade_date) / count(*) AS matched_share
FROM (SELECT *, lag(nav_date) OVER (PARTITION BY schemecode ORDER BY nav_date) AS previous_price FROM prices)
LEFT JOIN trading_days ON nav_date = trade_date
GROUP BY schemecode
