-- uses: build_model_dataset
WITH placed AS (
    SELECT schemecode, quarter, nav_date, count(*) OVER () * 4 // 5 AS train_rows,
           row_number() OVER (ORDER BY schemecode, nav_date) AS scheme_position,
           row_number() OVER (ORDER BY nav_date, schemecode) AS time_position
    FROM build_model_dataset
)
SELECT schemecode, quarter, nav_date,
       scheme_position, if(scheme_position <= train_rows, 'train', 'test') AS scheme_split,
       time_position, if(time_position <= train_rows, 'train', 'test') AS time_split
FROM placed
