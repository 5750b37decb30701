-- uses: build_model_dataset, pair_direct_regular_plans, expense_gap_history
WITH priced AS (
    SELECT schemecode, quarter, alpha, coalesce(filed.expense_gap, 0.01) AS gap, valid_from IS NULL AS is_estimate
    FROM build_model_dataset
    LEFT JOIN expense_gap_history AS filed
      ON regular_code = schemecode AND nav_date >= valid_from AND nav_date < coalesce(valid_to, 'infinity')
    WHERE schemecode IN (SELECT regular_code FROM pair_direct_regular_plans)
)
SELECT schemecode, quarter, gap AS expense_gap, is_estimate, alpha - gap / 252 AS net_alpha,
       net_alpha > 0 AS covers_fee, covers_fee <> (alpha - 0.01::DOUBLE / 252 > 0) AS verdict_changed
FROM priced
