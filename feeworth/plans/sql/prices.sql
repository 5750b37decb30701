-- One price per scheme and date: the usable record with the highest id.
SELECT schemecode, nav_date, max(record_id) AS record_id, arg_max(nav, record_id) AS nav
FROM nav_feed
WHERE nav_date IS NOT NULL AND isfinite(nav)
GROUP BY schemecode, nav_date
