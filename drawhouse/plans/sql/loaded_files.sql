-- The file of the download folder that a load takes for each contest.
WITH folder AS (
    SELECT * FROM judged_saves
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT * FROM folder
WHERE contest_number IS NOT NULL
QUALIFY file_name = max(file_name) OVER (PARTITION BY contest_number)
