-- uses: pair_direct_regular_plans
WITH fees AS (
    SELECT schemecode, effective_date, arg_max(ter_pct, filing_id) AS fee
    FROM expense_ratios
    WHERE effective_date IS NOT NULL AND isfinite(ter_pct)
    GROUP BY schemecode, effective_date
), days AS (
    SELECT DISTINCT regular_code, direct_code, effective_date AS valid_from
    FROM pair_direct_regular_plans JOIN fees ON schemecode IN (regular_code, direct_code)
), gaps AS (
    SELECT days.*, round((regular.fee - direct.fee) / 100, 6) AS expense_gap
    FROM days
    ASOF JOIN fees AS regular ON regular.schemecode = regular_code AND valid_from >= regular.effective_date
    ASOF JOIN fees AS direct ON direct.schemecode = direct_code AND valid_from >= direct.effective_date
    QUALIFY expense_gap IS DISTINCT FROM lag(expense_gap) OVER (PARTITION BY regular_code ORDER BY valid_from)
)
SELECT regular_code, valid_from, lead(valid_from) OVER (PARTITION BY regular_code ORDER BY valid_from) AS valid_to,
       direct_code, expense_gap
FROM gaps
