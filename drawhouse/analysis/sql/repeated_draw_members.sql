SELECT
    contest_number AS contest_nbr, first_contest_nbr, contest_qtty,
    draw_date AS draw_dt, balls_sorted
FROM complete_draws
JOIN repeated_draws ON balls_sorted = list_sort(balls)
