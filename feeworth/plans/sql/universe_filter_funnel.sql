-- uses: listing_verdicts
WITH removed AS (
    SELECT stage_no, stage,
           (SELECT count(*) FROM listing_verdicts WHERE list_contains(removes, verdict)) AS rows_removed
    FROM (VALUES (0, 'listed', []), (1, 'equity', ['incomplete', 'not_equity']), (2, 'category', ['excluded_category']),
                 (3, 'growth', ['not_growth']), (4, 'no_payout', ['payout_plan']), (5, 'distinct', ['repeated_code']),
                 (6, 'paired', ['unpaired'])) AS stages (stage_no, stage, removes)
)
SELECT stage_no, stage,
       ((SELECT count(*) FROM scheme_catalog) - sum(rows_removed) OVER (ORDER BY stage_no))::BIGINT AS rows_left,
       rows_removed
FROM removed
