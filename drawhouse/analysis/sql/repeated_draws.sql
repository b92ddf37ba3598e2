SELECT
    min(contest_number) AS first_contest_nbr,
    list_sort(balls) AS balls_sorted,
    count(*) AS contest_qtty,
    list(contest_number ORDER BY contest_number) AS contest_nbrs,
    min(draw_date) AS first_draw_dt,
    max(draw_date) AS last_draw_dt
FROM complete_draws
GROUP BY ALL
HAVING count(*) > 1
