-- uses: index_file_lines, validate_index_files
WITH winners AS (
    SELECT index_name, trade_date, file_id, try_cast(close_text AS DOUBLE) AS close_value
    FROM index_file_lines JOIN validate_index_files USING (file_id) JOIN index_files USING (file_id)
    WHERE verdict = 'ok' AND line_no > 0
    QUALIFY row_number() OVER (PARTITION BY index_name, trade_date ORDER BY file_id DESC, line_no DESC) = 1
), carried AS (
    SELECT * REPLACE (
        last_value(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY trade_date) AS close_value
    )
    FROM winners
)
SELECT *,
       close_value / nullif(lag(close_value) OVER (PARTITION BY index_name ORDER BY trade_date), 0) - 1 AS index_return
FROM carried
