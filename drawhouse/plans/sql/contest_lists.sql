-- Each contest's facts gathered into lists, which are empty where it has none.
SELECT
    c.contest_number AS contest_nbr,
    c.draw_date,
    ARRAY(
        SELECT dim_ball_id FROM fact_ball_draws
        WHERE dim_contest_id = c.contest_number
        ORDER BY dim_draw_position_id
    ) AS drawn,
    map_from_entries(ARRAY(
        SELECT (dim_prize_tier_id, {winners: winner_qtty::bigint, prize: prize_amt})
        FROM fact_prize_tiers
        WHERE dim_contest_id = c.contest_number
    )) AS tier,
    ARRAY(
        SELECT {city_nm: city_nm, state_cd: state_cd, winner_qtty: winner_count}
        FROM winning_places w
        WHERE w.contest_number = c.contest_number
        ORDER BY position
    ) AS won_in
FROM dated_and_placed c
