-- uses: build_fund_universe as old, downloaded_universe as new
SELECT schemecode,
       CASE WHEN old.schemename IS NULL THEN 'added'
            WHEN new.schemename IS NULL THEN 'removed'
            WHEN old.schemename <> new.schemename THEN 'renamed'
            ELSE 'unchanged' END AS change_type,
       old.schemename AS old_name, new.schemename AS new_name,
       coalesce(new.base_fund_name, old.base_fund_name) AS base_fund_name
FROM old FULL JOIN new USING (schemecode)
