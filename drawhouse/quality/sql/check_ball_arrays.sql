SELECT
    contest_nbr,
    len(balls_draw_order)::int AS ball_qtty,
    list_unique(balls_draw_order)::int AS distinct_ball_qtty,
    list_sort([e.key FOR e IN map_entries(list_histogram(balls_draw_order)) IF e.value > 1])
        AS repeated_balls,
    balls_sorted = list_sort(balls_draw_order) AS sorted_matches_flg
FROM cube_contest
WHERE ball_qtty != 15 OR distinct_ball_qtty != 15 OR NOT sorted_matches_flg
