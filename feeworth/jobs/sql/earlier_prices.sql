-- The prices as published before the latest quarter of deliveries began.
SELECT schemecode, nav_date, arg_max(nav, record_id) AS nav
FROM nav_feed
WHERE nav_date IS NOT NULL AND isfinite(nav)
  AND make_timestamp(epoch_us(published_at))
      < (SELECT date_trunc('quarter', make_timestamp(max(epoch_us(published_at)))) FROM nav_feed)
GROUP BY schemecode, nav_date
