SELECT model_name, year(snapshot_date) || 'Q' || quarter(snapshot_date) AS quarter, count(*) AS scored_rows,
       avg(prediction_prob) AS mean_prob, count(*) FILTER (outcome IN (0, 1)) AS judged_rows,
       avg(outcome) FILTER (outcome IN (0, 1)) AS positive_share,
       avg(((prediction_prob > 0.5)::INT = outcome)::INT) FILTER (outcome IN (0, 1)) AS accuracy
FROM prediction_log
WHERE prediction_prob BETWEEN 0 AND 1
GROUP BY 1, 2
