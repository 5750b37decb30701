-- uses: feed_panel as panel
WITH windows AS (
    SELECT *,
           row_number() OVER series - 1 AS earlier_rows,
           daily_return - benchmark_return AS excess_return,
           count(daily_return - benchmark_return) OVER past AS complete_rows,
           CASE WHEN count(daily_return) OVER past = 252 THEN avg(daily_return) OVER past END AS rolling_252d_return,
           CASE WHEN count(daily_return) OVER past < 252 THEN NULL
                WHEN min(daily_return) OVER past = max(daily_return) OVER past THEN 0
                ELSE stddev_samp(daily_return) OVER past END AS rolling_volatility,
           CASE WHEN count(daily_return - benchmark_return) OVER past = 252
                 AND min(benchmark_return) OVER past < max(benchmark_return) OVER past
                THEN covar_samp(daily_return, benchmark_return) OVER past / var_samp(benchmark_return) OVER past
           END AS beta,
           avg(daily_return - benchmark_return) OVER recent AS mean_excess,
           CASE WHEN count(daily_return - benchmark_return) OVER recent < 252 THEN NULL
                WHEN min(daily_return - benchmark_return) OVER recent
                   = max(daily_return - benchmark_return) OVER recent THEN 0
                ELSE stddev_samp(daily_return - benchmark_return) OVER recent END AS tracking_error,
           lag(nav_date, 91) OVER series AS base_date,
           lag(nav, 1) OVER series / nullif(lag(nav, 91) OVER series, 0) - 1 AS momentum_90d
    FROM panel
    WINDOW series AS (PARTITION BY schemecode ORDER BY nav_date, entry_no),
           past AS (PARTITION BY schemecode ORDER BY nav_date, entry_no ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY schemecode ORDER BY nav_date, entry_no ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT *,
       (rolling_252d_return - 0.06::DOUBLE / 252) / nullif(rolling_volatility, 0) AS rolling_sharpe,
       daily_return - beta * benchmark_return AS alpha,
       mean_excess / nullif(tracking_error, 0) AS information_ratio,
       0.01::DOUBLE AS expense_gap,
       daily_return - beta * benchmark_return - 0.01::DOUBLE / 252 AS net_alpha
FROM windows
