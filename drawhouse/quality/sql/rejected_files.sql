SELECT
    file_name,
    save_id,
    CASE
        WHEN ifnull(payload, '') = '' THEN 'empty_file'
        WHEN NOT json_valid(payload) THEN 'not_a_json_object'
        WHEN json_type(payload) != 'OBJECT' THEN 'not_a_json_object'
        ELSE 'no_contest_number'
    END AS reason_cd
FROM judged_saves
WHERE file_name LIKE '%.json'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY saved_at DESC, save_id DESC) = 1
    AND contest_number IS NULL
