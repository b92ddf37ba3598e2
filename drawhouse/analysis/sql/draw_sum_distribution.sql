WITH halves AS (
    SELECT
        range AS bits,
        bit_count(range) AS size,
        list_sum([((range >> (b - 1)) & 1) * b FOR b IN generate_series(1, 13)]) AS total
    FROM range(8192)
),
-- A draw is some of the balls 1 to 13 and, to make 15, some of 14 to 25.
possible AS (
    SELECT (low.total + high.total + 13 * high.size::int)::int AS ball_sum, count(*) AS ways
    FROM halves low
    JOIN halves high ON high.size = 15 - low.size AND high.bits < 4096
    GROUP BY ALL
)
SELECT
    ball_sum,
    count(seq) AS draw_qtty,
    ways AS combination_qtty,
    ways / 3268760 * sum(count(seq)) OVER () AS expected_qtty,
    (sum(count(seq)) OVER (ORDER BY ball_sum))::bigint AS cumulative_draw_qtty
FROM possible
LEFT JOIN complete_draws ON list_sum(balls) = ball_sum
GROUP BY ball_sum, ways
