-- uses: ingest_catalog_json
SELECT row_number() OVER (ORDER BY page_id, entry_no) AS listing_no, schemecode, schemename, isin
FROM ingest_catalog_json
