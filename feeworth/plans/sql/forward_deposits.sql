-- uses: quarter_scores, quarter_end_snapshots
WITH periods AS (
    SELECT model_name, strategy, earning.quarter_start, avg(quarter_return) AS period_return
    FROM (SELECT *, unnest(['Baseline', 'ML Strategy']) AS strategy FROM quarter_scores) AS held
    JOIN quarter_end_snapshots AS earning
      ON earning.schemecode = held.schemecode AND earning.quarter_start = held.quarter_start + INTERVAL 3 MONTH
    WHERE (is_pick OR strategy = 'Baseline') AND quarter_return IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, strategy, list(quarter_start ORDER BY quarter_start) AS days,
       list_reduce(list(period_return ORDER BY quarter_start),
                   lambda value, r: (value + 15000) * (1 + r), 0::DOUBLE) AS final_portfolio_value
FROM periods
GROUP BY model_name, strategy
