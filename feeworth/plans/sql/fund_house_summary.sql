-- uses: listing_verdicts, prices
SELECT fund_house, count(DISTINCT schemecode) AS schemes, count(DISTINCT base_fund_name) AS funds,
       count(DISTINCT prices.schemecode) AS priced_schemes, count(nav) AS price_rows,
       min(nav_date) AS first_date, max(nav_date) AS last_date
FROM listing_verdicts LEFT JOIN prices USING (schemecode)
WHERE verdict = 'kept'
GROUP BY fund_house
