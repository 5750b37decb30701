-- Tries all 10,000 rates on `flows (portfolio, flow_date, amount)`, which the using statement supplies.
WITH timed AS (
    SELECT portfolio, (flow_date - min(flow_date) OVER (PARTITION BY portfolio)) / 365 AS years, sum(amount) AS amount
    FROM flows
    GROUP BY portfolio, flow_date
), tried AS (
    SELECT portfolio, grid_index, -0.99::DOUBLE + 5.99::DOUBLE * grid_index / 9999 AS xirr,
           abs(sum(amount / pow(1 + (-0.99::DOUBLE + 5.99::DOUBLE * grid_index / 9999), years))) AS miss
    FROM (SELECT *, unnest(range(10000)) AS grid_index FROM timed)
    GROUP BY portfolio, grid_index
)
SELECT portfolio, arg_min(grid_index, (miss, grid_index))::INT AS grid_index, arg_min(xirr, (miss, grid_index)) AS xirr
FROM tried
WHERE isfinite(miss)
GROUP BY portfolio
