WITH days AS (
    SELECT unnest(generate_series(
        min(draw_date), max(greatest(draw_date, next_draw_date)), INTERVAL 1 DAY
    ))::date AS d
    FROM landed_documents
),
parts AS (
    SELECT
        d,
        (month(d) + 5) // 6 AS half,
        (month(d) + 1) // 2 AS sixth,
        string_split('JANEIRO FEVEREIRO MARCO ABRIL MAIO JUNHO JULHO AGOSTO SETEMBRO OUTUBRO '
            || 'NOVEMBRO DEZEMBRO', ' ')[month(d)] AS month_word,
        string_split('SEGUNDA-FEIRA TERCA-FEIRA QUARTA-FEIRA QUINTA-FEIRA SEXTA-FEIRA SABADO '
            || 'DOMINGO', ' ')[isodow(d)] AS day_word
    FROM days
)
SELECT
    strftime(d, '%Y%m%d')::int AS dim_date_id,
    d AS date_dt,
    strftime(d, '%d/%m/%Y') AS date_desc,
    format('{}, {} DE {} DE {}', day_word, day(d), month_word, year(d)) AS date_long_desc,
    year(d)::int AS year_nbr,
    day(last_day(make_date(year(d), 2, 1))) = 29 AS leap_year_flg,
    half::int AS semester_nbr,
    format('{}O SEMESTRE', half) AS semester_nm,
    format('{}{}', year(d), half)::int AS year_semester_nbr,
    quarter(d)::int AS quarter_nbr,
    format('{}O TRIMESTRE', quarter(d)) AS quarter_nm,
    format('{}{}', year(d), quarter(d))::int AS year_quarter_nbr,
    sixth::int AS bimester_nbr,
    format('{}O BIMESTRE', sixth) AS bimester_nm,
    format('{}0{}', year(d), sixth)::int AS year_bimester_nbr,
    month(d)::int AS month_nbr,
    month_word AS month_nm,
    month_word[:3] AS month_abbr_nm,
    strftime(d, '%Y%m')::int AS year_month_nbr,
    format('{}/{}', month_word[:3], year(d)) AS year_month_desc,
    day(last_day(d))::int AS days_in_month_qtty,
    make_date(year(d), month(d), 1) AS month_start_dt,
    last_day(d) AS month_end_dt,
    day(d) = 1 AS month_start_flg,
    day(d + 1) = 1 AS month_end_flg,
    isoyear(d)::int AS iso_year_nbr,
    week(d)::int AS iso_week_nbr,
    yearweek(d)::int AS year_week_nbr,
    date_trunc('week', d)::date AS week_start_dt,
    date_trunc('week', d)::date + 6 AS week_end_dt,
    day(d)::int AS day_nbr,
    dayofyear(d)::int AS day_of_year_nbr,
    isodow(d)::int AS day_of_week_nbr,
    day_word AS day_of_week_nm,
    day_word[:3] AS day_of_week_abbr_nm,
    isodow(d) > 5 AS weekend_flg,
    holiday_name IS NOT NULL AS holiday_flg,
    ifnull(holiday_name, '---NAO SE APLICA---') AS holiday_nm
FROM parts
LEFT JOIN build_holiday_dictionary ON holiday_date = d
