WITH matches AS (
    SELECT
        save_id,
        s.contest_number,
        l.contest_number AS other,
        bit_count(s.bits & l.bits)::int AS shared
    FROM saved_draws s
    JOIN complete_draws l ON l.contest_number != s.contest_number
)
SELECT
    save_id,
    contest_number,
    count(*) AS match_qtty,
    first(other ORDER BY shared DESC, other) AS best_match_nbr,
    max(shared) AS shared_ball_qtty
FROM matches
WHERE shared >= 14
GROUP BY ALL
