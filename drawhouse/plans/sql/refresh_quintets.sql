WITH rebuilt AS (
    WITH landed_draws AS (SELECT * FROM merged_landing)
    SELECT * FROM $ball_quintets
)
SELECT
    ball_1_nbr, ball_2_nbr, ball_3_nbr, ball_4_nbr, ball_5_nbr,
    ball_quintets.together_qtty AS before_qtty,
    rebuilt.together_qtty,
    rebuilt.together_pct
FROM ball_quintets
JOIN rebuilt USING (ball_1_nbr, ball_2_nbr, ball_3_nbr, ball_4_nbr, ball_5_nbr)
