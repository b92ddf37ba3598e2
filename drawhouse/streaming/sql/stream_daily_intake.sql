SELECT
    (saved_at AT TIME ZONE 'UTC')::date AS save_dt,
    count(*) AS save_qtty,
    count(*) FILTER (contest_number IS NULL) AS unreadable_qtty,
    count(*) FILTER (file_name != contest_number || '.json') AS misnamed_qtty,
    count(DISTINCT contest_number) AS contest_qtty
FROM judged_saves
GROUP BY ALL
