-- Every readable save with its typed members.
WITH landed_draws AS (
    SELECT save_id AS contest_number, payload FROM judged_saves WHERE contest_number IS NOT NULL
)
SELECT s.* EXCLUDE (payload), d.* EXCLUDE (contest_number)
FROM judged_saves s
JOIN $landed_documents d ON d.contest_number = s.save_id
