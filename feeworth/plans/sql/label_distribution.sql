-- uses: build_model_dataset
SELECT coalesce(quarter, 'ALL') AS quarter, commission_justified, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY build_model_dataset.quarter) AS share,
       count(*) FILTER (future_net_alpha IS NULL) AS without_future
FROM build_model_dataset
GROUP BY commission_justified, ROLLUP (build_model_dataset.quarter)
