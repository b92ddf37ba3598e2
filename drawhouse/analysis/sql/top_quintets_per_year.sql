WITH counts AS (
    SELECT
        year(draw_date)::int AS year_nbr,
        quintet_bits,
        count(*) FILTER (bits & quintet_bits = quintet_bits) AS together_qtty,
        count(*) AS draw_qtty
    FROM complete_draws
    CROSS JOIN all_quintets
    WHERE draw_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.year_nbr,
    (row_number() OVER (PARTITION BY this.year_nbr ORDER BY this.together_qtty DESC, quintet))::int
        AS rank_nbr,
    quintet AS balls,
    this.together_qtty,
    this.draw_qtty,
    later.together_qtty AS next_year_together_qtty
FROM counts this
JOIN all_quintets USING (quintet_bits)
LEFT JOIN counts later
    ON later.quintet_bits = this.quintet_bits AND later.year_nbr = this.year_nbr + 1
QUALIFY rank_nbr <= 10
