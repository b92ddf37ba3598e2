WITH compared AS (
    SELECT
        year(this.draw_date)::int AS year_nbr,
        earlier.next_estimated_prize AS announced,
        this.total_prize_tier_one_amount AS paid
    FROM landed_documents this
    JOIN landed_documents earlier ON earlier.contest_number = this.contest_number - 1
)
SELECT
    year_nbr,
    count(*) AS contest_qtty,
    count(*) FILTER (announced > paid) AS overstated_qtty,
    sum(announced)::decimal(28, 2) AS announced_amt,
    sum(paid)::decimal(28, 2) AS paid_amt,
    sum(abs(announced - paid))::decimal(28, 2) AS absolute_error_amt
FROM compared
WHERE year_nbr IS NOT NULL AND announced > 0 AND paid > 0
GROUP BY year_nbr
