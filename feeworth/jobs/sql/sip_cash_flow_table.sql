-- uses: quarter_end_snapshots
WITH deposits AS (
    SELECT mandate_id, quarter_start, quarter_return, 3 * monthly_amount AS deposit
    FROM sip_mandates JOIN quarter_end_snapshots USING (schemecode)
    WHERE isfinite(monthly_amount) AND monthly_amount > 0 AND quarter_return IS NOT NULL
      AND quarter_start BETWEEN start_date AND coalesce(end_date, 'infinity')
)
SELECT mandate_id, quarter_start AS flow_date, 'deposit' AS kind, -deposit AS amount FROM deposits
UNION ALL
SELECT mandate_id, max(quarter_start), 'redemption',
       list_reduce(list(quarter_return ORDER BY quarter_start), lambda value, r: value * (1 + r) + deposit, 0::DOUBLE)
FROM deposits
GROUP BY mandate_id, deposit
