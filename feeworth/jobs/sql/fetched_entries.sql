-- uses: fetch_verdicts
WITH elements AS (
    SELECT fetch_id, schemecode, is_current, unnest(document -> '$.data[*]') AS element,
           unnest(range(json_array_length(document, '$.data')::BIGINT))::INT AS entry_no
    FROM fetch_verdicts
    WHERE verdict = 'usable'
), raw AS (
    SELECT * EXCLUDE (element), element ->> '$.date' AS raw_date, element ->> '$.nav' AS raw_nav FROM elements
)
SELECT *,
       if(regexp_full_match(raw_date, '\d\d?-\d\d?-\d{4}'), try_strptime(raw_date, '%d-%m-%Y')::DATE, NULL) AS nav_date,
       if(regexp_full_match(raw_nav, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(raw_nav AS DOUBLE)), try_cast(raw_nav AS DOUBLE), NULL) AS nav
FROM raw
