SELECT trade_date,
       row_number() OVER (ORDER BY trade_date) AS day_no,
       lag(trade_date) OVER (ORDER BY trade_date) AS previous_day
FROM (SELECT DISTINCT trade_date FROM index_quotes WHERE trade_date IS NOT NULL)
