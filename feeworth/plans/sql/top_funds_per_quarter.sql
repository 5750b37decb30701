-- uses: quarter_scores
SELECT model_name, quarter, schemecode, pick_rank, prediction_prob, candidates FROM quarter_scores WHERE is_pick
