WITH RECURSIVE links AS MATERIALIZED (SELECT one, other FROM draw_pairs WHERE shared >= 14),
reached (contest_nbr, relative) AS (
    SELECT contest_number, contest_number FROM complete_draws
    UNION
    SELECT contest_nbr, other FROM reached JOIN links ON one = relative
)
SELECT
    contest_nbr,
    min(relative) AS cluster_nbr,
    count(*) AS cluster_contest_qtty,
    count(DISTINCT bits) AS cluster_ball_set_qtty
FROM reached
JOIN complete_draws ON contest_number = relative
GROUP BY contest_nbr
