-- uses: judged_predictions
WITH counts AS (
    SELECT DISTINCT model_name, prediction_prob AS threshold,
           (sum(outcome) OVER at_or_above)::BIGINT AS tp, (sum(1 - outcome) OVER at_or_above)::BIGINT AS fp
    FROM judged_predictions
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY prediction_prob DESC)
)
SELECT *, tp / (tp + fp) AS "precision",
       tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS recall,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS false_positive_rate
FROM counts
