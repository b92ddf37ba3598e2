SELECT
    shared_ball_qtty AS min_shared_qtty,
    (SELECT count(*) * (count(*) - 1) // 2 FROM complete_draws) AS all_pair_qtty,
    at_least_pair_qtty AS pair_estimate
FROM overlap_histogram
WHERE shared_ball_qtty >= 11
