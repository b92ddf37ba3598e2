WITH mark AS (SELECT coalesce(max(contest_number), 0) AS highest FROM landed_draws)
SELECT contest_number, save_id, draw_date, collected_amount
FROM latest_documents, mark
WHERE contest_number > highest
QUALIFY contest_number = highest + row_number() OVER (ORDER BY contest_number)
