WITH rebuilt AS (
    WITH landed_draws AS (SELECT * FROM merged_landing)
    SELECT * FROM $cube_contest
),
compared AS (
    SELECT
        contest_nbr,
        CASE
            WHEN old.draw_dt IS NULL THEN 'inserted'
            WHEN new.draw_dt IS NULL THEN 'deleted'
            ELSE 'updated'
        END AS change_cd,
        to_json(old) AS old_row,
        to_json(new) AS new_row,
        if(new.draw_dt IS NULL, old, new) AS shown
    FROM cube_contest old
    FULL JOIN rebuilt new USING (contest_nbr)
)
SELECT
    contest_nbr,
    change_cd,
    list_sort([
        name FOR name IN json_keys(new_row)
        IF change_cd = 'updated' AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
    ]) AS changed_columns,
    shown.draw_dt,
    shown.balls_sorted,
    shown.collected_amt
FROM compared
WHERE old_row IS DISTINCT FROM new_row
