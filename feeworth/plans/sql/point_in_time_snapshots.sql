-- uses: quarter_end_snapshots
WITH known AS (
    SELECT schemecode, date_trunc('quarter', nav_date)::DATE AS quarter_start, nav_date AS known_date, nav AS known_nav
    FROM nav_feed
    WHERE isfinite(nav) AND epoch_us(published_at) < epoch_us(date_trunc('quarter', nav_date) + INTERVAL 3 MONTH)
    QUALIFY row_number() OVER (PARTITION BY schemecode, quarter_start ORDER BY nav_date DESC, record_id DESC) = 1
)
SELECT schemecode, quarter, nav_date AS final_date, nav AS final_nav, known_date, known_nav,
       known_date IS NULL OR known_date <> nav_date OR known_nav <> nav AS restated
FROM quarter_end_snapshots LEFT JOIN known USING (schemecode, quarter_start)
