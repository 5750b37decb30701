-- uses: fetched_entries
SELECT fetch_id, entry_no, schemecode,
       CASE WHEN nav IS NOT NULL THEN 'bad_date' WHEN nav_date IS NOT NULL THEN 'bad_nav' ELSE 'both' END AS reason,
       raw_date, raw_nav
FROM fetched_entries
WHERE nav_date IS NULL OR nav IS NULL
