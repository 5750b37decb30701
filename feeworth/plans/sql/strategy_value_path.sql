-- uses: build_model_dataset, score_with_saved_model
WITH held AS (
    SELECT 'Baseline' AS strategy, schemecode, quarter FROM score_with_saved_model
    UNION ALL
    SELECT 'ML Strategy', schemecode, quarter FROM score_with_saved_model
    QUALIFY row_number() OVER (PARTITION BY quarter ORDER BY prediction_prob DESC, schemecode)
            <= greatest(1, count(*) OVER (PARTITION BY quarter) // 10)
), periods AS (
    SELECT strategy, quarter, date_trunc('quarter', min(nav_date))::DATE AS deposit_date, count(*) AS holdings,
           avg(rolling_252d_return) / 4 AS period_return
    FROM held JOIN build_model_dataset USING (schemecode, quarter)
    GROUP BY strategy, quarter
)
SELECT *, 15000::DOUBLE * count(*) OVER so_far AS deposited,
       list_reduce(list(period_return) OVER so_far, lambda value, r: value * (1 + r) + 15000, 0::DOUBLE)
           AS portfolio_value
FROM periods
WINDOW so_far AS (PARTITION BY strategy ORDER BY deposit_date)
