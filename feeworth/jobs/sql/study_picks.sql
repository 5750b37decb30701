-- uses: model_dataset_from_payloads as build_model_dataset, score_with_saved_model
SELECT schemecode, quarter, schemename, prediction_prob,
       row_number() OVER (PARTITION BY quarter ORDER BY prediction_prob DESC, schemecode)
           <= greatest(1, count(*) OVER (PARTITION BY quarter) // 10) AS is_pick
FROM score_with_saved_model JOIN build_model_dataset USING (schemecode, quarter)
