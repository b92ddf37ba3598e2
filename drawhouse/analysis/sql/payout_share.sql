SELECT
    contest_number AS contest_nbr,
    collected_amount AS collected_amt,
    paid AS paid_amt,
    100 * paid::double / collected_amount::double AS payout_pct,
    100 * (sum(paid) OVER so_far)::double / (sum(collected_amount) OVER so_far)::double
        AS cumulative_payout_pct
FROM settled_contests
WINDOW so_far AS (ORDER BY contest_number)
