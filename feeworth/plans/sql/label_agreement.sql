-- uses: build_model_dataset, whole_quarter_labels
SELECT quarter, count(*) AS row_count,
       count(*) FILTER (commission_justified + next_quarter_justified = 2) AS both_justified,
       count(*) FILTER (commission_justified > next_quarter_justified) AS only_by_day,
       count(*) FILTER (commission_justified < next_quarter_justified) AS only_by_quarter,
       1 - (only_by_day + only_by_quarter) / count(*) AS agreement
FROM build_model_dataset JOIN whole_quarter_labels USING (schemecode, quarter)
WHERE future_net_alpha IS NOT NULL AND next_quarter_justified IS NOT NULL
GROUP BY quarter
