WITH counted AS (
    SELECT
        'bronze_draws' AS table_nm,
        count(*) AS row_qtty,
        unnest(['contest_number', 'is_accumulated', 'draw_date']) AS column_nm,
        unnest([count(contest_number), count(is_accumulated), count(draw_date)]) AS filled
    FROM bronze_draws
    UNION ALL
    SELECT 'bronze_ball_draws', count(*), 'ball_number', count(ball_number) FROM bronze_ball_draws
    UNION ALL
    SELECT
        'dim_location',
        count(*),
        unnest(['location_nm', 'city_nm', 'state_cd']),
        unnest([count(location_nm), count(city_nm), count(state_cd)])
    FROM dim_location
    UNION ALL
    SELECT
        'dim_contest',
        count(*),
        unnest(['draw_dim_date_id', 'next_draw_dim_date_id', 'dim_location_id',
            'is_accumulated_flg', 'independence_day_flg']),
        unnest([count(draw_dim_date_id), count(next_draw_dim_date_id), count(dim_location_id),
            count(is_accumulated_flg), count(independence_day_flg)])
    FROM dim_contest
)
SELECT
    table_nm, column_nm, row_qtty,
    row_qtty - filled AS null_qtty,
    row_qtty = filled AS passed_flg
FROM counted
