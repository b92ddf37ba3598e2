WITH reloaded AS (
    WITH landed_draws AS (SELECT * FROM loaded_files)
    SELECT * FROM $member_values
)
SELECT
    member_nm,
    count(*) AS contest_qtty,
    min(contest_number) AS first_contest_nbr,
    max(contest_number) AS last_contest_nbr
FROM member_values
JOIN reloaded USING (contest_number, member_nm)
WHERE member_values.typed_value IS DISTINCT FROM reloaded.typed_value
GROUP BY member_nm
