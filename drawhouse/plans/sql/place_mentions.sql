-- Every place that a document names, cleaned. Position 0 is the place of the draw itself.
WITH sent AS (
    SELECT
        contest_number, 0 AS position, draw_location AS venue,
        split_part(draw_city_state, ',', 1) AS city, split_part(draw_city_state, ',', 2) AS state,
        NULL AS winner_count
    FROM landed_documents
    UNION ALL
    SELECT contest_number, winner_index, '---NAO SE APLICA---', city, state, winner_count
    FROM bronze_winning_municipalities
),
normalised AS (
    SELECT
        contest_number, position, winner_count,
        strip_accents(upper(trim(COLUMNS(['venue', 'city', 'state']), ' ')))
    FROM sent
)
SELECT
    contest_number, position, winner_count,
    coalesce(venue_nm, if(venue = '', '---NAO INFORMADO---', venue)) AS location_nm,
    if(city = '', '---NAO INFORMADO---', city) AS city_nm,
    if(city = 'CANAL ELETRONICO', 'XX',
        coalesce(MAP {'--': 'XX', 'C': 'CE', 'G': 'GO'}[state], state))
        AS state_cd,
    ('0x' || md5(array_to_string(
        [coalesce(part, '<null>') FOR part IN [location_nm, city_nm, state_cd]], '|'
    ))[:13])::bigint AS dim_location_id
FROM normalised
LEFT JOIN venue_aliases ON alias_nm = venue
