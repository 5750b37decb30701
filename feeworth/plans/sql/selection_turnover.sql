-- uses: quarter_scores
WITH baskets AS (
    SELECT model_name, quarter, quarter_start, list(schemecode) AS codes FROM quarter_scores WHERE is_pick GROUP BY ALL
)
SELECT baskets.model_name, baskets.quarter, len(baskets.codes) AS picks,
       coalesce(len(list_intersect(baskets.codes, earlier.codes)), 0) AS stayed,
       picks - stayed AS entered, coalesce(len(earlier.codes), 0) - stayed AS exited,
       if(earlier.codes IS NULL, NULL, entered / picks) AS turnover
FROM baskets
LEFT JOIN baskets AS earlier
  ON earlier.model_name = baskets.model_name AND earlier.quarter_start + INTERVAL 3 MONTH = baskets.quarter_start
