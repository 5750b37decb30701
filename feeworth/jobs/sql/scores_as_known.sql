-- uses: vintage_prices as prices, scored_dataset
SELECT * REPLACE (schemecode.code AS schemecode)
FROM scored_dataset
WHERE date_trunc('quarter', nav_date) = scored_dataset.schemecode.vintage
