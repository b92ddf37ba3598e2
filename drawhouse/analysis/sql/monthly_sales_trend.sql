WITH sold AS (
    SELECT date_trunc('month', draw_date) AS month, collected_amount
    FROM landed_documents
    WHERE draw_date IS NOT NULL AND collected_amount > 0
),
series AS (
    SELECT
        strftime(month, '%Y%m')::int AS year_month_nbr,
        count(collected_amount) AS contest_qtty,
        ifnull(sum(collected_amount), 0)::decimal(28, 2) AS collected_amt
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sold
    )
    LEFT JOIN sold USING (month)
    GROUP BY month
)
SELECT
    *,
    (sum(collected_amt) OVER (months ROWS 11 PRECEDING))::decimal(28, 2) AS trailing_12_months_amt,
    100 * (collected_amt - lag(collected_amt, 12) OVER months)::double
        / nullif(lag(collected_amt, 12) OVER months, 0)::double AS year_over_year_pct
FROM series
WINDOW months AS (ORDER BY year_month_nbr)
