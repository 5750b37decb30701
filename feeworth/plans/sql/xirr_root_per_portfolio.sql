-- uses: ledger_flows
WITH RECURSIVE timed AS (
    SELECT portfolio, list({'years': years, 'amount': amount} ORDER BY years) AS flows,
           sum(amount / pow(1 - 0.99::DOUBLE, years)) AS at_lowest, sum(amount / pow(6, years)) AS at_highest,
           isfinite(at_lowest) AND isfinite(at_highest) AND sign(at_lowest) * sign(at_highest) < 0 AS bracketed
    FROM (SELECT *, (flow_date - min(flow_date) OVER (PARTITION BY portfolio)) / 365 AS years FROM ledger_flows)
    GROUP BY portfolio
), halving AS (
    SELECT portfolio, 0 AS step, -0.99::DOUBLE AS low, 5::DOUBLE AS high FROM timed WHERE bracketed
    UNION ALL
    SELECT portfolio, step + 1, if(is_above, middle, low), if(is_above, high, middle)
    FROM (SELECT *, (low + high) / 2 AS middle,
                 sign(list_sum([flow.amount / pow(1 + (low + high) / 2, flow.years) FOR flow IN flows]))
                     = sign(at_lowest) AS is_above
          FROM halving JOIN timed USING (portfolio))
    WHERE step < 55
)
SELECT portfolio AS portfolio_id, bracketed, low AS xirr
FROM timed LEFT JOIN (SELECT * FROM halving WHERE step = 55) USING (portfolio)
