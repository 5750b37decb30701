SELECT *, (prediction_prob > 0.5)::INT AS prediction
FROM prediction_log
WHERE prediction_prob BETWEEN 0 AND 1 AND outcome IN (0, 1)
