SELECT
    ('0x' || md5(contest_number || '|' || draw_order)[:13])::bigint AS fact_ball_draw_id,
    contest_number AS dim_contest_id,
    draw_order AS dim_draw_position_id,
    ball_number AS dim_ball_id
FROM bronze_ball_draws
SEMI JOIN dated_and_placed USING (contest_number)
SEMI JOIN ball_names USING (ball_number)
SEMI JOIN ball_orders USING (draw_order)
