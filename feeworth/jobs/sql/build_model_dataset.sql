-- uses: feature_snapshots
WITH labelled AS (
    SELECT schemecode, quarter, nav_date, nav, daily_return, benchmark_return, rolling_252d_return,
           rolling_volatility, rolling_sharpe, beta, alpha, information_ratio, expense_gap, net_alpha, momentum_90d,
           lead(net_alpha) OVER (PARTITION BY schemecode ORDER BY nav_date) AS future_net_alpha
    FROM feature_snapshots
)
SELECT *, CASE WHEN future_net_alpha > 0 THEN 1 ELSE 0 END AS commission_justified
FROM labelled
WHERE COLUMNS(* EXCLUDE (future_net_alpha)) IS NOT NULL
