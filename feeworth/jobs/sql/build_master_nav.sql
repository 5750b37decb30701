-- uses: build_fund_universe, stream_payload_ingest
SELECT schemecode, entry_no, nav_date, nav, schemename,
       nav / nullif(lag(nav) OVER (PARTITION BY schemecode ORDER BY nav_date, entry_no), 0) - 1 AS daily_return
FROM stream_payload_ingest JOIN build_fund_universe USING (schemecode)
