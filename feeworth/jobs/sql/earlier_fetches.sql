SELECT * FROM main.nav_payloads
WHERE (fetched_at AT TIME ZONE 'UTC')::DATE < (SELECT (max(fetched_at) AT TIME ZONE 'UTC')::DATE FROM main.nav_payloads)
