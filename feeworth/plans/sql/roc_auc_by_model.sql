-- uses: judged_predictions
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prediction_prob)
              + (count(*) OVER (PARTITION BY model_name, prediction_prob) - 1) / 2 AS mid_rank
    FROM judged_predictions
)
SELECT model_name, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_name
