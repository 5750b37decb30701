-- uses: fetched_entries
SELECT schemecode, entry_no, fetch_id, nav_date, nav
FROM fetched_entries
WHERE is_current AND nav_date IS NOT NULL AND nav IS NOT NULL
