-- uses: build_fund_universe
SELECT regular.schemecode AS regular_code, min(direct.schemecode) AS direct_code, base_fund_name,
       count(*) AS direct_candidates
FROM build_fund_universe AS regular JOIN build_fund_universe AS direct USING (base_fund_name)
WHERE NOT contains(regular.scheme_lower, 'direct') AND contains(direct.scheme_lower, 'direct')
GROUP BY regular.schemecode, base_fund_name
