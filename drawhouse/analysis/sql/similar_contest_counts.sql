SELECT
    contest_number AS contest_nbr,
    count(*) FILTER (shared = 13) AS shared_13_qtty,
    count(*) FILTER (shared = 14) AS shared_14_qtty,
    count(*) FILTER (shared = 15) AS shared_15_qtty,
    first(other ORDER BY shared DESC, other) AS best_match_nbr
FROM complete_draws
LEFT JOIN draw_pairs ON one = contest_number AND shared >= 13
GROUP BY contest_number
