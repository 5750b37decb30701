-- uses: build_model_dataset, score_with_saved_model
SELECT schemecode, quarter, nav_date, net_alpha, prediction_prob
FROM build_model_dataset JOIN score_with_saved_model USING (schemecode, quarter)
QUALIFY row_number() OVER (PARTITION BY schemecode ORDER BY nav_date DESC) = 1
