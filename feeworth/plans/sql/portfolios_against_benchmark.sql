-- uses: grown_flows as ledger_flows, xirr_root_per_portfolio
WITH totals AS (
    SELECT portfolio AS portfolio_id, count(*) AS flow_count, count(*) - count(amount) AS unpriced_flows,
           max(flow_date) AS end_date, if(unpriced_flows = 0, sum(greatest(-amount, 0)), NULL) AS grown_deposits,
           if(unpriced_flows = 0, sum(greatest(amount, 0)), NULL) AS grown_proceeds
    FROM ledger_flows
    GROUP BY portfolio
)
SELECT totals.*, nullif(grown_proceeds, 0) / nullif(grown_deposits, 0) AS wealth_ratio,
       if(unpriced_flows = 0, xirr, NULL) AS annual_excess
FROM totals JOIN xirr_root_per_portfolio USING (portfolio_id)
