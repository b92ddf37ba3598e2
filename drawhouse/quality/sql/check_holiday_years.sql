SELECT *, holiday_qtty > 0 AS passed_flg
FROM (
    SELECT
        year_nbr,
        count(*) AS day_qtty,
        (SELECT count(*) FROM build_holiday_dictionary WHERE year(holiday_date) = year_nbr)
            AS holiday_qtty
    FROM dim_date
    GROUP BY year_nbr
)
