-- uses: quarter_scores
WITH judged AS (
    SELECT *, (prediction_prob > 0.5)::INT = outcome AS is_right FROM quarter_scores WHERE outcome IN (0, 1)
)
SELECT a.model_name AS model_a, b.model_name AS model_b, quarter, count(*) AS shared_schemes,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       avg(a.is_right::INT) AS accuracy_a, avg(b.is_right::INT) AS accuracy_b
FROM judged AS a JOIN judged AS b USING (quarter, schemecode)
WHERE a.model_name < b.model_name
GROUP BY 1, 2, 3
