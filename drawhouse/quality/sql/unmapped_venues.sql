WITH spellings AS (
    SELECT
        strip_accents(upper(trim(draw_location, ' '))) AS location_nm,
        count(*) AS contest_qtty,
        min(contest_number) AS first_contest_nbr,
        max(contest_number) AS last_contest_nbr
    FROM landed_documents
    GROUP BY ALL
)
SELECT
    spellings.*,
    venue_nm AS nearest_venue_nm,
    levenshtein(location_nm, venue_nm)::int AS distance_qtty
FROM spellings
LEFT JOIN venue_aliases ON true
WHERE location_nm != ''
    AND location_nm NOT IN (SELECT unnest([alias_nm, venue_nm]) FROM venue_aliases)
QUALIFY row_number() OVER (PARTITION BY location_nm ORDER BY distance_qtty, venue_nm) = 1
