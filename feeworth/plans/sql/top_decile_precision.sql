-- uses: judged_predictions
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction_prob DESC, prediction_id)
              <= count(*) OVER (PARTITION BY model_name) // 10 AS is_top
    FROM judged_predictions
)
SELECT model_name, count(*) AS row_count, count(*) // 10 AS top_rows,
       avg(outcome) FILTER (is_top) AS precision_top_decile, min(prediction_prob) FILTER (is_top) AS cutoff_prob,
       avg(outcome) AS base_rate
FROM placed
GROUP BY model_name
