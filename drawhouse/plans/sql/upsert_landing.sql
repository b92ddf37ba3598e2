WITH landed_draws AS (SELECT * FROM merged_landing)
SELECT
    contest_number, outcome, save_id, kept_fetched_at AT TIME ZONE 'UTC' AS kept_fetched_at,
    draw_date, collected_amount, remarks
FROM merged_landing
JOIN $landed_documents USING (contest_number)
