-- uses: price_returns
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY schemecode ORDER BY nav_date)
              - row_number() OVER (PARTITION BY schemecode, nav ORDER BY nav_date) AS run
    FROM price_returns
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY schemecode, nav, run ORDER BY nav_date) AS run_length FROM runs
)
SELECT schemecode, nav_date, nav, daily_return, run_length,
       CASE WHEN nav <= 0 THEN 'not_positive'
            WHEN abs(daily_return) > 0.2::DOUBLE THEN 'jump'
            WHEN run_length >= 5 THEN 'frozen' END AS reason
FROM counted
WHERE reason IS NOT NULL
