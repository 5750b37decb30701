-- uses: ledger_flows, benchmark_returns
SELECT portfolio, flow_date,
       amount * first(close_value) OVER (PARTITION BY portfolio ORDER BY flow_date DESC) / close_value AS amount
FROM ledger_flows ASOF LEFT JOIN (FROM benchmark_returns WHERE close_value > 0) ON flow_date >= trade_date
