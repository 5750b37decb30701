-- uses: prices, stream_payload_ingest
WITH fetched AS (
    SELECT schemecode, nav_date, arg_min(nav, entry_no) AS nav FROM stream_payload_ingest GROUP BY schemecode, nav_date
)
SELECT schemecode,
       count(*) FILTER (fetched.nav IS NULL) AS feed_only,
       count(*) FILTER (prices.nav IS NULL) AS fetched_only,
       count(*) FILTER (prices.nav IS NOT NULL AND fetched.nav IS NOT NULL) AS shared_dates,
       count(*) FILTER (prices.nav <> fetched.nav) AS differing_dates,
       max(abs(prices.nav - fetched.nav)) AS max_abs_difference
FROM prices FULL JOIN fetched USING (schemecode, nav_date)
GROUP BY schemecode
