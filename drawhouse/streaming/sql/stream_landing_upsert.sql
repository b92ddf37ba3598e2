SELECT
    contest_number, save_id, saved_at AT TIME ZONE 'UTC' AS saved_at,
    draw_date, collected_amount, remarks
FROM latest_documents
