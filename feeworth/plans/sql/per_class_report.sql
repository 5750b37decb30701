-- uses: judged_predictions
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (prediction = class AND outcome = class) AS hits,
           count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (outcome = class) AS support,
           coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged_predictions)
    GROUP BY model_name, class
)
SELECT model_name, class::VARCHAR AS report_line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT
FROM classes
GROUP BY 1
