-- uses: price_returns, load_index_files
SELECT schemecode, index_name, count(*) AS shared_days, corr(daily_return, index_return) AS correlation,
       regr_slope(daily_return, index_return) AS beta, regr_intercept(daily_return, index_return) AS mean_alpha
FROM price_returns JOIN load_index_files ON nav_date = trade_date
WHERE daily_return IS NOT NULL AND index_return IS NOT NULL
GROUP BY schemecode, index_name
HAVING count(*) >= 252 AND min(daily_return) < max(daily_return) AND min(index_return) < max(index_return)
QUALIFY row_number() OVER (PARTITION BY schemecode ORDER BY correlation DESC, index_name) = 1
