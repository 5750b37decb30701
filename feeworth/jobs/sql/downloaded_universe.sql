-- uses: downloaded_listings as listings, build_fund_universe
SELECT * FROM build_fund_universe
