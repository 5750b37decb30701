-- uses: build_model_dataset, listing_verdicts
WITH cards AS (
    SELECT fund_house, coalesce(year(nav_date)::VARCHAR, 'ALL') AS period, count(DISTINCT schemecode) AS schemes,
           count(*) AS row_count, sum(commission_justified) / count(*) AS justified_share,
           avg(future_net_alpha) AS mean_future_net_alpha
    FROM build_model_dataset JOIN listing_verdicts USING (schemecode)
    WHERE verdict = 'kept' AND future_net_alpha IS NOT NULL
    GROUP BY fund_house, ROLLUP (year(nav_date))
)
SELECT *, rank() OVER (PARTITION BY period ORDER BY justified_share DESC) AS house_rank FROM cards
