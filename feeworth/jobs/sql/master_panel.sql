-- uses: build_master_nav, benchmark_returns
SELECT schemecode, nav_date, entry_no, nav, daily_return, benchmark_return
FROM build_master_nav JOIN benchmark_returns ON nav_date = trade_date
