-- uses: ledger_flows as flows, grid_rates
SELECT portfolio AS portfolio_id, count(*) AS flow_count, sum(amount) AS net_amount, grid_index, xirr
FROM flows LEFT JOIN grid_rates USING (portfolio)
GROUP BY ALL
