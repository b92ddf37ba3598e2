WITH gaps AS (
    SELECT seq - lag(seq) OVER (PARTITION BY ball ORDER BY seq) - 1 AS skipped
    FROM (SELECT seq, unnest(balls) AS ball FROM complete_draws)
)
SELECT
    length AS gap_length_qtty,
    count(skipped) AS gap_qtty,
    25 * ((SELECT count(*) FROM complete_draws) - length - 1) * pow(0.6, 2) * pow(0.4, length)
        AS expected_qtty
FROM (SELECT unnest(generate_series(0, max(skipped))) AS length FROM gaps)
LEFT JOIN gaps ON skipped = length
GROUP BY length
