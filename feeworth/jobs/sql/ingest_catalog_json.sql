WITH elements AS (
    SELECT page_id, unnest(range(json_array_length(body)::BIGINT)) AS entry_no, unnest(body -> '$[*]') AS element
    FROM catalog_pages
), fields AS (
    SELECT page_id, entry_no, [lower(trim(name)) FOR name IN json_keys(element)] AS names, element -> '$.*' AS contents,
           contents[list_position(names, 'schemecode')] AS code
    FROM elements
)
SELECT page_id, entry_no::INT AS entry_no,
       if(regexp_full_match(code::VARCHAR, '-?\d+|"\d+"'), try_cast(code ->> '$' AS BIGINT), NULL) AS schemecode,
       contents[list_position(names, 'schemename')] ->> '$' AS schemename,
       contents[list_position(names, 'isin')] ->> '$' AS isin,
       coalesce(array_to_string(
           list_sort([name FOR name IN names IF name NOT IN ('schemecode', 'schemename', 'isin')]), ','
       ), '') AS extra_keys
FROM fields
