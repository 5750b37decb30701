WITH delays AS (
    SELECT DISTINCT record_id, make_timestamp(epoch_us(published_at))::DATE AS publish_day,
           if(isfinite(nav), publish_day - nav_date, NULL) AS delay
    FROM nav_feed
)
SELECT publish_day, count(*) AS records, count(*) - count(delay) AS unusable_records,
       count(*) FILTER (delay > 1) AS late_records, max(delay)::INT AS max_delay_days
FROM delays
GROUP BY publish_day
