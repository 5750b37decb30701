-- uses: listing_verdicts
SELECT schemecode, schemename, isin, scheme_lower, base_fund_name FROM listing_verdicts WHERE verdict = 'kept'
