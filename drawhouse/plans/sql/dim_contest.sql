SELECT
    contest_number AS dim_contest_id,
    contest_number AS contest_nbr,
    strftime(draw_date, '%Y%m%d')::int AS draw_dim_date_id,
    CASE WHEN next_draw_date >= (SELECT min(draw_date) FROM landed_documents)
        THEN strftime(next_draw_date, '%Y%m%d')::int
    END AS next_draw_dim_date_id,
    dim_location_id,
    is_accumulated AS is_accumulated_flg,
    show_city_detail AS show_city_detail_flg,
    is_special AS independence_day_flg,
    strip_accents(upper(trim(remarks, ' '))) AS remarks_desc,
    previous_contest_number AS previous_contest_nbr,
    final_contest_number_0_5 AS final_contest_nbr,
    next_contest_number AS next_contest_nbr
FROM dated_and_placed
JOIN place_mentions USING (contest_number)
WHERE position = 0
