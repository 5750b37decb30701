-- uses: quarter_end_snapshots
WITH holdings AS (
    SELECT DISTINCT investor_id, schemecode, quarter, quarter_return
    FROM sip_mandates JOIN quarter_end_snapshots USING (schemecode)
    WHERE quarter_return IS NOT NULL
      AND start_date < quarter_start + INTERVAL 3 MONTH
      AND coalesce(end_date, 'infinity') >= greatest(start_date, quarter_start)
)
SELECT investor_id, quarter, count(*) AS schemes, avg(quarter_return) AS mean_return,
       min(quarter_return) AS worst_return, max(quarter_return) AS best_return
FROM holdings
GROUP BY investor_id, quarter
