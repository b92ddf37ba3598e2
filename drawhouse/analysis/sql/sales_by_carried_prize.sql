WITH bands AS (
    SELECT
        year(this.draw_date)::int AS year_nbr,
        ceil(earlier.next_accumulated_amount::decimal(28, 2) * 0.000001)::bigint AS band_nbr,
        count(*) AS contest_qtty,
        sum(earlier.next_accumulated_amount)::double / count(*) AS carried_avg,
        sum(this.collected_amount)::double / count(*) AS collected_avg
    FROM landed_documents this
    JOIN landed_documents earlier ON earlier.contest_number = this.contest_number - 1
    WHERE this.draw_date IS NOT NULL
        AND this.collected_amount > 0
        AND earlier.next_accumulated_amount IS NOT NULL
    GROUP BY ALL
)
SELECT bands.*, bands.collected_avg / plain.collected_avg AS uplift
FROM bands
LEFT JOIN bands plain ON plain.year_nbr = bands.year_nbr AND plain.band_nbr = 0
