WITH rolled AS (
    SELECT *, contest_number - row_number() OVER (ORDER BY contest_number) AS run
    FROM landed_documents
    WHERE is_accumulated
),
streaks AS (
    SELECT
        min(contest_number) AS first_contest_nbr,
        max(contest_number) AS last_contest_nbr,
        count(*) AS contest_qtty,
        max(next_accumulated_amount) AS peak_carried_amt,
        sum(collected_amount)::decimal(28, 2) AS collected_amt
    FROM rolled
    GROUP BY run
)
SELECT streaks.*, contest_number AS won_contest_nbr, total_prize_tier_one_amount AS won_prize_amt
FROM streaks
LEFT JOIN landed_documents ON contest_number = last_contest_nbr + 1 AND NOT is_accumulated
