WITH last_lines AS (
    SELECT trade_date, CAST(nullif(trim(replace(close_text, ',', '')), '') AS DOUBLE) AS close_value
    FROM index_quotes
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY line_no DESC) = 1
), carried AS (
    SELECT trade_date,
           last_value(close_value IGNORE NULLS) OVER (ORDER BY trade_date) AS close_value,
           last_lines.close_value IS NULL AS was_blank
    FROM last_lines
)
SELECT *, close_value / nullif(lag(close_value) OVER (ORDER BY trade_date), 0) - 1 AS benchmark_return
FROM carried
