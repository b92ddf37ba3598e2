SELECT
    ('0x' || md5(contest_number || '|' || position)[:13])::bigint AS fact_winning_municipality_id,
    contest_number AS dim_contest_id,
    position AS winner_index_nbr,
    dim_location_id,
    winner_count AS winner_qtty
FROM winning_places
