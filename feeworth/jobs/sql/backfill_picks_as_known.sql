-- uses: scores_as_known as known_scores, scored_dataset
WITH picked AS (
    SELECT *, row_number() OVER (PARTITION BY side, quarter ORDER BY prediction_prob DESC, schemecode)
                  <= greatest(1, count(*) OVER (PARTITION BY side, quarter) // 10) AS is_pick
    FROM (SELECT 'known' AS side, * FROM known_scores UNION ALL SELECT 'final', * FROM scored_dataset)
)
SELECT schemecode, quarter, known.nav_date, known.rolling_252d_return, known.rolling_volatility, known.rolling_sharpe,
       known.beta, known.alpha, known.information_ratio, known.momentum_90d,
       known.prediction_prob AS known_prob, latest.prediction_prob AS final_prob,
       coalesce(known.is_pick, false) AS known_pick, coalesce(latest.is_pick, false) AS final_pick
FROM (FROM picked WHERE side = 'known') AS known
FULL JOIN (FROM picked WHERE side = 'final') AS latest USING (schemecode, quarter)
