-- Each contest's latest readable save.
SELECT * FROM judged_saves
WHERE contest_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contest_number ORDER BY saved_at DESC, save_id DESC) = 1
