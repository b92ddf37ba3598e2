SELECT
    strftime(draw_date, '%Y%m')::int AS year_month_nbr,
    count(*) AS contest_qtty,
    count(*) FILTER (is_accumulated) AS rollover_qtty,
    ifnull(sum(collected_amount), 0)::decimal(28, 2) AS collected_amt
FROM latest_documents
WHERE draw_date IS NOT NULL
GROUP BY ALL
