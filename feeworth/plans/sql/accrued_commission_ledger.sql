-- uses: prices, due_instalments, pair_direct_regular_plans, expense_gap_history
WITH positive AS (
    SELECT * FROM prices WHERE nav > 0 AND schemecode IN (SELECT regular_code FROM pair_direct_regular_plans)
), bought AS (
    SELECT due.schemecode, investor_id, nav_date AS bought_on, monthly_amount / nav AS units
    FROM due_instalments AS due
    ASOF JOIN positive ON positive.schemecode = due.schemecode AND due_date <= nav_date
), days AS (
    SELECT schemecode, nav_date, count(DISTINCT investor_id) AS investors, sum(units) * nav AS assets
    FROM positive JOIN bought USING (schemecode)
    WHERE bought_on <= nav_date
    GROUP BY schemecode, nav_date, nav
)
SELECT schemecode AS regular_code, year(nav_date) || 'Q' || quarter(nav_date) AS quarter, count(*) AS accrual_days,
       count(*) - count(expense_gap) AS estimated_days, arg_max(investors, nav_date) AS investors,
       arg_max(assets, nav_date) AS closing_assets, sum(assets * coalesce(expense_gap, 0.01) / 252) AS commission
FROM days
LEFT JOIN expense_gap_history AS filed
  ON filed.regular_code = schemecode AND nav_date >= valid_from AND nav_date < coalesce(valid_to, 'infinity')
GROUP BY 1, 2
