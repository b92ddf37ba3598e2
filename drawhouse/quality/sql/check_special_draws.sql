SELECT
    year(draw_date)::int AS year_nbr,
    count(*) AS flagged_contests_qtty,
    min(contest_number) AS first_contest_nbr,
    max(contest_number) AS last_contest_nbr,
    count(*) = 1 AS passed_flg
FROM dated_and_placed
WHERE is_special
GROUP BY ALL
