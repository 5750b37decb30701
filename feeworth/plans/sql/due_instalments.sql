-- Every instalment of a funded mandate that falls due by the feed's last date.
WITH months AS (
    SELECT *, unnest(generate_series(0, date_diff('month', start_date, (SELECT max(nav_date) FROM nav_feed)))) AS step
    FROM sip_mandates
    WHERE isfinite(monthly_amount) AND monthly_amount > 0
)
SELECT *, (start_date + to_months(step::INT))::DATE AS due_date
FROM months
WHERE due_date <= coalesce(end_date, 'infinity')
