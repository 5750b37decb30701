-- uses: prices, trading_days
WITH lives AS (
    SELECT schemecode, min(nav_date) AS first_date, max(nav_date) AS last_date FROM prices GROUP BY schemecode
), missed AS (
    SELECT lives.schemecode, trade_date,
           day_no - row_number() OVER (PARTITION BY lives.schemecode ORDER BY trade_date) AS run
    FROM lives
    JOIN trading_days ON trade_date BETWEEN first_date AND last_date
    ANTI JOIN prices ON prices.schemecode = lives.schemecode AND nav_date = trade_date
)
SELECT schemecode, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missed_days
FROM missed
GROUP BY schemecode, run
