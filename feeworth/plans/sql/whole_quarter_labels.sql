-- uses: prices, benchmark_returns
WITH ends AS (
    SELECT schemecode, nav_date, year(nav_date) * 4 + quarter(nav_date) AS quarter_no, nav, close_value
    FROM prices JOIN benchmark_returns ON nav_date = trade_date
    QUALIFY row_number() OVER (PARTITION BY schemecode, quarter_no ORDER BY nav_date DESC) = 1
), leads AS (
    SELECT ends.*,
           ends.nav / nullif(earlier.nav, 0) - 1 AS fund_return,
           ends.close_value / nullif(earlier.close_value, 0) - 1 AS index_return,
           fund_return - index_return - 0.01::DOUBLE / 4 AS quarter_net_alpha
    FROM ends
    LEFT JOIN ends AS earlier ON earlier.schemecode = ends.schemecode AND earlier.quarter_no = ends.quarter_no - 1
)
SELECT leads.schemecode, year(leads.nav_date) || 'Q' || quarter(leads.nav_date) AS quarter,
       leads.fund_return, leads.index_return, leads.quarter_net_alpha,
       (later.quarter_net_alpha > 0)::INT AS next_quarter_justified
FROM leads
LEFT JOIN leads AS later ON later.schemecode = leads.schemecode AND later.quarter_no = leads.quarter_no + 1
