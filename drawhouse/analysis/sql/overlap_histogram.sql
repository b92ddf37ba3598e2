SELECT
    shared AS shared_ball_qtty,
    count(one) // 2 AS pair_qtty,
    (sum(pair_qtty) OVER (ORDER BY shared DESC))::bigint AS at_least_pair_qtty,
    sum(pair_qtty) OVER () * probability AS expected_pair_qtty
FROM overlap_odds
LEFT JOIN draw_pairs USING (shared)
GROUP BY shared, probability
