SELECT
    ['city', 'state', 'total'][1 + grouping(state_cd) + grouping(city_nm)] AS level_cd,
    ifnull(state_cd, 'ALL') AS state_cd,
    ifnull(city_nm, 'ALL') AS city_nm,
    count(*) AS entry_qtty,
    ifnull(sum(winner_count), 0)::bigint AS winner_qtty,
    count(DISTINCT contest_number) AS contest_qtty,
    max(contest_number) AS last_contest_nbr
FROM winning_places
GROUP BY ROLLUP (winning_places.state_cd, winning_places.city_nm)
HAVING count(*) > 0
