-- uses: quarter_end_snapshots, build_fund_universe
WITH ends AS (
    SELECT schemecode, quarter, quarter_start, nav,
           list_filter(
               ['flexi cap', 'mid cap', 'small cap', 'large cap', 'multi cap', 'contra', 'focused', 'value', 'equity'],
               lambda keyword: contains(scheme_lower, keyword))[1] AS category,
           if(contains(scheme_lower, 'direct'), 'direct', 'regular') AS plan_type
    FROM quarter_end_snapshots JOIN build_fund_universe USING (schemecode)
    WHERE nav > 0
), growths AS (
    SELECT later.*, later.nav / earlier.nav AS growth
    FROM (SELECT *, unnest([1, 3]) AS horizon_years FROM ends) AS later
    JOIN ends AS earlier
      ON earlier.schemecode = later.schemecode AND earlier.quarter_start = later.quarter_start - to_years(horizon_years)
), ranked AS (
    SELECT schemecode, quarter, horizon_years, category, plan_type, growth ** (1 / horizon_years) - 1 AS annual_return,
           count(*) OVER alike AS peers, rank() OVER (alike ORDER BY growth DESC) AS peer_rank
    FROM growths
    WINDOW alike AS (PARTITION BY quarter, horizon_years, category, plan_type)
)
SELECT *, (1 + 4 * (peer_rank - 1) // peers)::INT AS quartile FROM ranked
