WITH wanted AS (
    SELECT unnest(generate_series(1, max(contest_number))) AS contest_number FROM landed_draws
),
holes AS (
    SELECT contest_number, if(save_id IS NULL, 'missing', 'filled') AS status, collected_amount
    FROM wanted
    ANTI JOIN landed_draws USING (contest_number)
    LEFT JOIN latest_documents USING (contest_number)
),
runs AS (
    SELECT
        *,
        contest_number - row_number() OVER (PARTITION BY status ORDER BY contest_number) AS run
    FROM holes
)
SELECT
    min(contest_number) AS first_nbr,
    max(contest_number) AS last_nbr,
    status,
    count(*) AS contest_qtty,
    sum(collected_amount)::decimal(28, 2) AS collected_amt
FROM runs
GROUP BY status, run
