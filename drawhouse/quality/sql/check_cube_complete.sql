SELECT
    contest_number AS contest_nbr,
    CASE
        WHEN d.draw_date IS NULL THEN 'no_date'
        WHEN l.contest_nbr IS NULL THEN 'no_place'
        WHEN len(drawn) = 0 THEN 'no_balls'
        ELSE 'no_tiers'
    END AS reason_cd,
    l.contest_nbr IS NOT NULL AS in_dim_contest_flg
FROM landed_documents d
LEFT JOIN contest_lists l ON l.contest_nbr = contest_number
WHERE contest_number NOT IN (SELECT contest_nbr FROM cube_contest)
