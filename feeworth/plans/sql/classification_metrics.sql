-- uses: judged_predictions
SELECT model_name,
       count(*) FILTER (prediction = 1 AND outcome = 1) AS tp, count(*) FILTER (prediction = 1 AND outcome = 0) AS fp,
       count(*) FILTER (prediction = 0 AND outcome = 1) AS fn, count(*) FILTER (prediction = 0 AND outcome = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM judged_predictions
GROUP BY model_name
