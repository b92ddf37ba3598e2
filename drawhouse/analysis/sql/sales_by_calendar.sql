WITH labelled AS (
    SELECT
        isodow(draw_date)::varchar AS weekday,
        if(holiday_date IS NULL, 'N', 'Y') AS holiday,
        if(is_special, 'Y', 'N') AS special,
        collected_amount,
        (collected_amount::decimal(28, 2) * 100)::bigint AS cents
    FROM dated_and_placed
    LEFT JOIN build_holiday_dictionary ON holiday_date = draw_date
    WHERE collected_amount > 0
)
SELECT
    ifnull(weekday, 'ALL') AS weekday_cd,
    ifnull(holiday, 'ALL') AS holiday_cd,
    ifnull(special, 'ALL') AS special_cd,
    count(*) AS contest_qtty,
    sum(collected_amount)::decimal(28, 2) AS collected_amt,
    sum(cents)::double / count(*) / 100 AS collected_avg,
    median(cents) / 100 AS collected_median
FROM labelled
GROUP BY CUBE (weekday, holiday, special)
HAVING count(*) > 0
