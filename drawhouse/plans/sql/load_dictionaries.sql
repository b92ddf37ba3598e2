SELECT
    'dim_ball' AS dimension_nm,
    ball_number::int AS dim_id,
    ball_number::int AS natural_nbr,
    ball_name AS member_nm
FROM ball_names
UNION ALL
SELECT 'dim_draw_position', draw_order::int, draw_order::int, order_name FROM ball_orders
