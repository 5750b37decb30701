-- uses: quarter_end_snapshots
WITH RECURSIVE plans AS (
    SELECT opening.schemecode, opening.quarter AS start_quarter, sum(15000 / buying.nav) * closing.nav AS final_value,
           list((closing.nav_date - buying.nav_date) / 365) AS years_held
    FROM quarter_end_snapshots AS opening
    JOIN quarter_end_snapshots AS closing
      ON closing.schemecode = opening.schemecode AND closing.quarter_start = opening.quarter_start + INTERVAL 2 YEAR
    JOIN quarter_end_snapshots AS buying
      ON buying.schemecode = opening.schemecode
     AND buying.quarter_start >= opening.quarter_start AND buying.quarter_start < closing.quarter_start
    WHERE buying.nav > 0 AND closing.nav > 0
    GROUP BY opening.schemecode, opening.quarter, closing.nav
    HAVING count(*) = 8
), halving AS (
    SELECT *, 0 AS step, -0.99::DOUBLE AS low, 5::DOUBLE AS high
    FROM plans
    WHERE final_value BETWEEN list_sum([15000 * pow(0.01, held) FOR held IN years_held])
                          AND list_sum([15000 * pow(6, held) FOR held IN years_held])
    UNION ALL
    SELECT schemecode, start_quarter, final_value, years_held, step + 1,
           if(is_above, (low + high) / 2, low), if(is_above, high, (low + high) / 2)
    FROM (SELECT *, list_sum([15000 * pow(1 + (low + high) / 2, held) FOR held IN years_held]) < final_value AS is_above
          FROM halving)
    WHERE step < 55
)
SELECT schemecode, start_quarter, plans.final_value, low AS xirr
FROM plans LEFT JOIN (SELECT * FROM halving WHERE step = 55) USING (schemecode, start_quarter)
