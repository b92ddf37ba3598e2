WITH answers AS (
    SELECT
        pick_id,
        len(chosen)::int AS ball_qtty,
        count(contest_number) AS contest_qtty,
        min(contest_number) AS first_contest_nbr,
        max(contest_number) AS last_contest_nbr,
        arg_max_null(draw_date, contest_number) AS last_draw_dt
    FROM valid_picks
    LEFT JOIN complete_draws ON list_has_all(balls, chosen)
    GROUP BY ALL
)
SELECT * EXCLUDE (picked) FROM ball_picks LEFT JOIN answers USING (pick_id)
