WITH marked AS (
    SELECT *, coalesce(nav_date IS NOT NULL AND isfinite(nav), false) AS is_usable FROM nav_feed
), dates AS (
    SELECT schemecode, nav_date, true AS is_usable, max(record_id) AS newest, count(DISTINCT nav) AS navs
    FROM marked
    WHERE marked.is_usable
    GROUP BY schemecode, nav_date
)
SELECT schemecode, count(*) AS delivered_rows, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (NOT is_usable) AS unusable_records,
       count(DISTINCT record_id) FILTER (record_id < newest) AS superseded_records,
       count(DISTINCT nav_date) FILTER (is_usable) AS priced_dates,
       count(DISTINCT nav_date) FILTER (navs > 1) AS restated_dates,
       min(nav_date) FILTER (is_usable) AS first_date, max(nav_date) FILTER (is_usable) AS last_date
FROM marked LEFT JOIN dates USING (schemecode, nav_date, is_usable)
GROUP BY schemecode
