-- uses: build_model_dataset
WITH placed AS (
    SELECT feature, value, commission_justified,
           1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
               // count(*) OVER (PARTITION BY feature) AS decile
    FROM build_model_dataset
    UNPIVOT (value FOR feature IN (rolling_252d_return, rolling_volatility, rolling_sharpe, beta, alpha,
                                   information_ratio, expense_gap, momentum_90d))
)
SELECT feature, decile::INT AS decile, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value,
       avg(commission_justified) AS justified_share,
       avg(commission_justified) / nullif((SELECT avg(commission_justified) FROM build_model_dataset), 0) AS lift
FROM placed
GROUP BY 1, 2
