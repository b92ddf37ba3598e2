SELECT
    contest_number AS contest_nbr,
    ball::int AS ball_nbr,
    seq AS contest_seq,
    list_contains(balls, ball) AS drawn_flg,
    count(*) FILTER (drawn_flg) OVER so_far AS total_hit_qtty,
    (count(*) FILTER (drawn_flg) OVER (so_far ROWS 24 PRECEDING))::int AS last_25_hit_qtty,
    seq - max(seq) FILTER (drawn_flg) OVER so_far AS current_gap_qtty
FROM complete_draws, range(1, 26) every (ball)
WINDOW so_far AS (PARTITION BY ball ORDER BY seq)
