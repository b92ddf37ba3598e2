WITH successive AS (
    SELECT len(list_intersect(a.balls, b.balls)) AS repeated
    FROM complete_draws a
    JOIN complete_draws b ON b.seq = a.seq + 1
)
SELECT
    shared AS repeated_qtty,
    count(repeated) AS draw_qtty,
    probability * sum(count(repeated)) OVER () AS expected_qtty
FROM overlap_odds
LEFT JOIN successive ON repeated = shared
GROUP BY shared, probability
