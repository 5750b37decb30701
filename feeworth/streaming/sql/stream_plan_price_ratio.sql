-- uses: pair_direct_regular_plans, prices
SELECT regular_code, regular.nav_date, direct_code, regular.nav AS regular_nav, direct.nav AS direct_nav,
       direct.nav / nullif(regular.nav, 0) AS price_ratio
FROM pair_direct_regular_plans
JOIN prices AS regular ON regular.schemecode = regular_code
JOIN prices AS direct ON direct.schemecode = direct_code AND direct.nav_date = regular.nav_date
