-- uses: price_returns
SELECT * FROM price_returns
