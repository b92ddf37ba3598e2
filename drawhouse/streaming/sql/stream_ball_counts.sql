WITH counted AS (
    SELECT *, count(*) OVER (ORDER BY contest_number DESC) - 1 AS later
    FROM saved_draws
    SEMI JOIN latest_saves USING (save_id)
),
history AS (SELECT nullif(15 * count(*), 0) AS slots FROM counted)
SELECT
    ball::int AS ball_nbr,
    count(later) AS hit_qtty,
    (2000000 * hit_qtty + slots) // (2 * slots) / 1e4 AS total_pct,
    max(contest_number) AS last_contest_nbr,
    min(later) AS current_gap_qtty
FROM range(1, 26) every (ball)
CROSS JOIN history
LEFT JOIN counted ON list_contains(balls, ball)
GROUP BY ball, slots
