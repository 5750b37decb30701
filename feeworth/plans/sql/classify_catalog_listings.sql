-- uses: listing_verdicts
SELECT listing_no, schemecode, base_fund_name, fund_house, verdict FROM listing_verdicts
