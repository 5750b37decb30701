-- uses: realised_commission_drag, expense_gap_history
WITH days AS (
    SELECT *, first_date + unnest(range(last_date - first_date))::INT AS day FROM realised_commission_drag
)
SELECT days.regular_code, days.direct_code, last_date - first_date AS priced_days, count(*) AS filed_days,
       avg(expense_gap) AS filed_gap, annual_drag, annual_drag - avg(expense_gap) AS unexplained_drag
FROM days ASOF JOIN expense_gap_history AS filed ON filed.regular_code = days.regular_code AND day >= valid_from
GROUP BY days.regular_code, days.direct_code, first_date, last_date, annual_drag
