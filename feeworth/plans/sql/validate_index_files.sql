-- uses: index_file_lines
WITH summaries AS (
    SELECT file_id, any_value(date_headers) AS dates, any_value(close_headers) AS closes,
           count(*) FILTER (line_no > 0) AS data_lines,
           bool_or(line_no > 0 AND trade_date IS NULL) AS has_bad_date,
           bool_or(line_no > 0 AND NOT (regexp_full_match(close_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                        AND isfinite(try_cast(close_text AS DOUBLE)))) AS has_bad_close
    FROM index_files LEFT JOIN index_file_lines USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN dates[1] IS NULL OR closes[1] IS NULL THEN 'missing_column'
            WHEN len(dates) > 1 OR len(closes) > 1 THEN 'ambiguous_column'
            WHEN has_bad_date THEN 'bad_date'
            WHEN has_bad_close THEN 'bad_close'
            ELSE 'ok' END AS verdict,
       if(len(dates) = 1, dates[1], NULL) AS date_header, if(len(closes) = 1, closes[1], NULL) AS close_header,
       data_lines
FROM summaries
