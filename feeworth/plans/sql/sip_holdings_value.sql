-- uses: prices, due_instalments
WITH positive AS (
    SELECT *, arg_max(nav, nav_date) OVER (PARTITION BY schemecode) AS latest_nav FROM prices WHERE nav > 0
), made AS (
    SELECT mandate_id, monthly_amount AS paid, monthly_amount / nav AS bought, latest_nav
    FROM due_instalments AS due
    ASOF JOIN positive ON positive.schemecode = due.schemecode AND due_date <= nav_date
)
SELECT mandate_id, count(paid) AS instalments, coalesce(sum(paid), 0) AS invested, coalesce(sum(bought), 0) AS units,
       coalesce(sum(bought * latest_nav), 0) AS market_value
FROM sip_mandates LEFT JOIN made USING (mandate_id)
WHERE isfinite(monthly_amount) AND monthly_amount > 0
GROUP BY mandate_id
