WITH paused AS (
    SELECT
        file_name,
        saved_at AT TIME ZONE 'UTC' AS instant,
        instant > lag(instant) OVER (PARTITION BY file_name ORDER BY instant) + INTERVAL 24 HOURS
            AS after_pause
    FROM judged_saves
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY file_name ORDER BY instant) AS burst
    FROM paused
)
SELECT
    file_name, min(instant) AS first_saved_at, max(instant) AS last_saved_at, count(*) AS save_qtty
FROM numbered
GROUP BY file_name, burst
HAVING count(*) > 1
