WITH marked AS (
    SELECT
        *,
        (draw_date, collected_amount, balls) AS published,
        published IS DISTINCT FROM lag(published)
            OVER (PARTITION BY contest_number ORDER BY saved_at, save_id) AS changed
    FROM saved_documents
),
numbered AS (
    SELECT
        *,
        sum(changed::int) OVER (PARTITION BY contest_number ORDER BY saved_at, save_id) AS version
    FROM marked
)
SELECT
    contest_number,
    version::int AS version_nbr,
    min(saved_at) AT TIME ZONE 'UTC' AS valid_from,
    lead(valid_from) OVER (PARTITION BY contest_number ORDER BY version) AS valid_to,
    count(*) AS save_qtty,
    draw_date, collected_amount, balls
FROM numbered
GROUP BY contest_number, version, draw_date, collected_amount, balls
