-- The landing table after the download folder has been merged in.
SELECT
    contest_number,
    coalesce(f.payload, l.payload) AS payload,
    CASE
        WHEN f.save_id IS NULL THEN 'kept'
        WHEN l.payload IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome,
    f.save_id,
    CASE WHEN f.save_id IS NULL THEN l.fetched_at END AS kept_fetched_at
FROM landed_draws l
FULL JOIN loaded_files f USING (contest_number)
