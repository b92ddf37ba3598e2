WITH stretches AS (
    -- Along a stretch, a ball and its rank differ by the same amount.
    SELECT map_values(list_histogram([b - i FOR b, i IN list_sort(balls)])) AS lengths
    FROM complete_draws
)
SELECT
    slots.k AS run_qtty,
    count(lengths) AS draw_qtty,
    cuts.ways * slots.ways / 3268760 * sum(count(lengths)) OVER () AS expected_qtty,
    avg(list_max(lengths)) AS longest_run_avg,
    max(list_max(lengths))::int AS longest_run_max
FROM binomials cuts
JOIN binomials slots ON cuts.n = 14 AND slots.n = 11 AND slots.k = cuts.k + 1
LEFT JOIN stretches ON len(lengths) = slots.k
GROUP BY slots.k, cuts.ways, slots.ways
