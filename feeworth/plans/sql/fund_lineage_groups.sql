-- uses: listing_verdicts
WITH RECURSIVE clues AS (
    SELECT schemecode, 'name' AS kind, base_fund_name AS clue FROM listing_verdicts
    UNION
    SELECT schemecode, 'isin', isin FROM listing_verdicts
), links AS (
    SELECT DISTINCT a.schemecode, b.schemecode AS neighbour
    FROM clues AS a JOIN clues AS b USING (kind, clue)
    WHERE clue <> '' AND b.schemecode IS NOT NULL
), reached AS (
    SELECT DISTINCT schemecode, schemecode AS member FROM clues WHERE schemecode IS NOT NULL
    UNION
    SELECT reached.schemecode, neighbour FROM reached JOIN links ON links.schemecode = member
)
SELECT schemecode, min(member) AS lineage_id, count(*) AS group_size FROM reached GROUP BY schemecode
