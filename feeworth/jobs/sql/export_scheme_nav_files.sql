-- uses: build_master_nav
SELECT schemecode, schemecode || '_' || regexp_replace(schemename, '[/\\:*?"<>|]', '_', 'g') AS file_label,
       count(*) AS price_rows, min(nav_date) AS first_date, max(nav_date) AS last_date, sum(nav) AS nav_sum
FROM build_master_nav
GROUP BY schemecode, schemename
