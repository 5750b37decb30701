-- The newest valid score per model, scheme and quarter, with its place among that quarter's scores.
WITH newest AS (
    SELECT *, year(snapshot_date) || 'Q' || quarter(snapshot_date) AS quarter,
           date_trunc('quarter', snapshot_date)::DATE AS quarter_start
    FROM prediction_log
    WHERE prediction_prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name, schemecode, quarter_start ORDER BY prediction_id DESC) = 1
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, quarter) AS candidates,
           row_number() OVER (PARTITION BY model_name, quarter ORDER BY prediction_prob DESC, schemecode) AS pick_rank
    FROM newest
)
SELECT *, pick_rank <= greatest(1, candidates // 10) AS is_pick FROM placed
