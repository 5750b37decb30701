-- uses: build_model_dataset
WITH cells AS (
    SELECT schemecode, quarter, name, value
    FROM build_model_dataset
    UNPIVOT (value FOR name IN (rolling_252d_return, rolling_volatility, rolling_sharpe, beta, alpha,
                                information_ratio, momentum_90d, future_net_alpha))
), names AS (
    SELECT unnest(['rolling_252d_return', 'rolling_volatility', 'rolling_sharpe', 'beta', 'alpha',
                   'information_ratio', 'momentum_90d', 'future_net_alpha']) AS name
), found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS row_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (schemecode, quarter)
    GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(row_count, 0) AS row_count, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN found USING (column_a, column_b)
