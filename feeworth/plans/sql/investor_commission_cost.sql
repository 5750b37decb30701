-- uses: stream_plan_price_ratio, due_instalments
WITH shared AS (
    SELECT *, arg_max(regular_nav, nav_date) OVER pair AS last_regular,
           arg_max(direct_nav, nav_date) OVER pair AS last_direct
    FROM stream_plan_price_ratio
    WHERE regular_nav > 0 AND direct_nav > 0
    WINDOW pair AS (PARTITION BY regular_code)
)
SELECT investor_id, count(DISTINCT mandate_id) AS mandates, sum(monthly_amount) AS invested,
       sum(monthly_amount / regular_nav * last_regular) AS regular_value,
       sum(monthly_amount / direct_nav * last_direct) AS direct_value,
       round_even(direct_value - regular_value, 2) AS commission_cost
FROM due_instalments ASOF JOIN shared ON regular_code = schemecode AND due_date <= nav_date
GROUP BY investor_id
