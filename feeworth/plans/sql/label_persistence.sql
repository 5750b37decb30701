-- uses: build_model_dataset
WITH known AS (
    SELECT schemecode, year(nav_date) * 4 + quarter(nav_date) AS quarter_no, commission_justified
    FROM build_model_dataset
    WHERE future_net_alpha IS NOT NULL
), counts AS (
    SELECT (later.quarter_no - known.quarter_no)::INT AS quarters_apart,
           known.commission_justified AS from_label, later.commission_justified AS to_label, count(*) AS pairs
    FROM known JOIN known AS later USING (schemecode)
    WHERE later.quarter_no - known.quarter_no BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY quarters_apart, from_label) AS share FROM counts
