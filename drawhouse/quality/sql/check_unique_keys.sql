WITH keyed AS (
    SELECT 'save_id' AS check_nm, save_id::varchar AS key_desc FROM draw_files
    UNION ALL
    SELECT 'holiday_date', holiday_date FROM holiday_feed WHERE holiday_date IS NOT NULL
    UNION ALL
    SELECT 'contest_ball', contest_number || '|' || coalesce(ball_number::varchar, '<null>')
    FROM bronze_ball_draws
    UNION ALL
    SELECT 'contest_tier', contest_number || '|' || coalesce(prize_tier_number::varchar, '<null>')
    FROM listed_tiers
)
SELECT check_nm, key_desc, count(*) AS row_qtty FROM keyed GROUP BY ALL HAVING count(*) > 1
