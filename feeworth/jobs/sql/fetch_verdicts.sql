SELECT fetch_id, schemecode, document,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN json_array_length(document, '$.data') = 0 THEN 'empty'
            ELSE 'usable' END AS verdict,
       fetch_id IS NOT DISTINCT FROM max(if(verdict = 'usable', fetch_id, NULL)) OVER (PARTITION BY schemecode)
           AS is_current
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM nav_payloads)
