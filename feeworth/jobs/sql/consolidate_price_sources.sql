-- uses: prices, stream_payload_ingest
WITH offered AS (
    SELECT 'feed' AS source, schemecode, nav_date, nav FROM prices
    UNION ALL
    SELECT 'fetch', schemecode, nav_date, arg_min(nav, entry_no) FROM stream_payload_ingest GROUP BY ALL
), surviving AS (
    SELECT *, lag(nav) OVER series AS earlier, lead(nav) OVER series AS later
    FROM offered
    WHERE nav > 0
    WINDOW series AS (PARTITION BY source, schemecode ORDER BY nav_date)
    QUALIFY ((nav > 1.2 * earlier AND nav > 1.2 * later) OR (nav < 0.8 * earlier AND nav < 0.8 * later)) IS NOT TRUE
), merged AS (
    SELECT schemecode, nav_date, coalesce(fed.nav, fetched.nav) AS nav, coalesce(fed.source, fetched.source) AS source,
           if(fed.nav IS NOT NULL, fetched.nav, NULL) AS other_nav
    FROM (FROM surviving WHERE source = 'feed') AS fed
    FULL JOIN (FROM surviving WHERE source = 'fetch') AS fetched USING (schemecode, nav_date)
)
SELECT *, nav / lag(nav) OVER (PARTITION BY schemecode ORDER BY nav_date) - 1 AS daily_return FROM merged
