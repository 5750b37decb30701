-- Each scheme's whole history as published by the end of each quarter, as a series of its own.
SELECT {'code': schemecode, 'vintage': vintage} AS schemecode, nav_date, arg_max(nav, record_id) AS nav
FROM nav_feed
JOIN (SELECT DISTINCT date_trunc('quarter', nav_date) AS vintage FROM nav_feed)
  ON make_timestamp(epoch_us(published_at)) < vintage + INTERVAL 3 MONTH
WHERE nav_date IS NOT NULL AND isfinite(nav)
GROUP BY ALL
