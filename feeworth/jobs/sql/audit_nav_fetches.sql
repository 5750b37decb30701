-- uses: fetch_verdicts, fetched_entries
SELECT fetch_id, fetch_verdicts.schemecode, verdict, count(entry_no) AS entries,
       count(nav_date) FILTER (nav IS NOT NULL) AS good_entries,
       count(DISTINCT nav_date) FILTER (nav IS NOT NULL) AS distinct_dates,
       fetch_verdicts.is_current
FROM fetch_verdicts LEFT JOIN fetched_entries USING (fetch_id)
GROUP BY ALL
