-- uses: listing_verdicts
WITH unpaired AS (
    SELECT *, contains(scheme_lower, 'direct') AS is_direct FROM listing_verdicts WHERE verdict = 'unpaired'
), couples AS (
    -- DuckDB counts edits in bytes, so each character of a couple is first given a one-byte stand-in.
    SELECT regular.schemecode AS regular_code, direct.schemecode AS direct_code,
           regular.base_fund_name AS regular_base, direct.base_fund_name AS direct_base,
           array_to_string(list_distinct(string_split(regular_base || direct_base, '')), '') AS characters,
           array_to_string([chr(code::INT) FOR code IN generate_series(1, length(characters))], '') AS stand_ins
    FROM unpaired AS regular JOIN unpaired AS direct ON lower(regular.fund_house) = lower(direct.fund_house)
    WHERE direct.is_direct AND NOT regular.is_direct
)
SELECT regular_code, direct_code,
       levenshtein(translate(regular_base, characters, stand_ins),
                   translate(direct_base, characters, stand_ins))::INT AS edit_distance,
       regular_base, direct_base
FROM couples
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY regular_code ORDER BY edit_distance, direct_code) = 1
