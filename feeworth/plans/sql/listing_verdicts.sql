-- uses: stored_listings as listings
WITH screened AS (
    SELECT *, lower(schemename) AS scheme_lower,
           lower(schemename).replace('direct', '').replace('regular', '').replace('growth', '').replace('plan', '')
               .replace('option', '').replace('idcw', '').replace('dividend', '').translate('-()', '')
               .regexp_replace('[\s\v\x{85}\p{Z}]+', ' ', 'g').trim(' ') AS base_fund_name,
           nullif(regexp_extract(schemename, '[^\s\v\x{85}\p{Z}]+'), '') AS fund_house,
           CASE WHEN schemename IS NULL OR schemecode IS NULL THEN 'incomplete'
                WHEN NOT regexp_matches(scheme_lower,
                    'equity|flexi cap|mid cap|small cap|large cap|multi cap|contra|focused|value') THEN 'not_equity'
                WHEN regexp_matches(scheme_lower,
                    'etf|index|gold|liquid|debt|fof|fund of fund|hybrid|balanced|income|sectoral|thematic')
                    THEN 'excluded_category'
                WHEN NOT contains(scheme_lower, 'growth') THEN 'not_growth'
                WHEN regexp_matches(scheme_lower, 'idcw|dividend|payout|bonus') THEN 'payout_plan' END AS rejection
    FROM listings
), deduplicated AS (
    SELECT * REPLACE (coalesce(rejection, if(
        row_number() OVER (PARTITION BY rejection, schemecode ORDER BY listing_no) > 1, 'repeated_code', NULL
    )) AS rejection)
    FROM screened
)
SELECT * EXCLUDE (rejection),
       coalesce(rejection, if(count(*) OVER (PARTITION BY rejection, base_fund_name) > 1, 'kept', 'unpaired'))
           AS verdict
FROM deduplicated
