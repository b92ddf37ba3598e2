-- Each save once; a readable one has its contest number and its document without NULs.
SELECT DISTINCT
    save_id,
    file_name,
    saved_at,
    CASE WHEN file_name LIKE '%.json' AND json_valid(body)
        THEN try_cast(body ->> 'numero' AS bigint)
    END AS contest_number,
    replace(replace(replace(body, '\\', chr(1)), '\u0000', ''), chr(1), '\\') AS payload
FROM draw_files
