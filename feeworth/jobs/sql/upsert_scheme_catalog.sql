-- uses: downloaded_listings
WITH old AS (
    SELECT DISTINCT ON (schemecode) * FROM scheme_catalog WHERE schemecode IS NOT NULL ORDER BY schemecode, listing_no
), new AS (
    SELECT DISTINCT ON (schemecode) * FROM downloaded_listings WHERE schemecode IS NOT NULL
    ORDER BY schemecode, listing_no
), merged AS (
    SELECT schemecode, coalesce(new.schemename, old.schemename) AS schemename, coalesce(new.isin, old.isin) AS isin,
           old.listing_no IS NULL AS is_new, new.listing_no IS NULL AS is_absent,
           old.schemename AS old_name, old.isin AS old_isin
    FROM old FULL JOIN new USING (schemecode)
)
SELECT schemecode, schemename, isin,
       CASE WHEN is_new THEN 'inserted'
            WHEN is_absent THEN 'absent'
            WHEN schemename IS DISTINCT FROM old_name OR isin IS DISTINCT FROM old_isin THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       nullif(old_name, schemename) AS previous_name
FROM merged
