-- uses: price_returns, benchmark_returns
SELECT schemecode, nav_date, 0 AS entry_no, nav, daily_return, benchmark_return
FROM price_returns JOIN benchmark_returns ON nav_date = trade_date
