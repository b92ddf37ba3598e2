WITH broken (contest_number, rule_cd) AS (
    SELECT contest_number, 'sorted_list'
    FROM landed_documents
    WHERE sorted_balls IS DISTINCT FROM list_sort(balls) OR list_count(balls) < len(balls)
    UNION
    SELECT contest_number, 'tier_ordinal'
    FROM listed_tiers
    WHERE ordinal + prize_tier_number IS DISTINCT FROM 16
    UNION
    SELECT contest_number, 'rollover_flag'
    FROM bronze_prize_tiers
    JOIN landed_documents USING (contest_number)
    WHERE prize_tier_number = 15 AND is_accumulated != (winner_count = 0)
)
SELECT contest_number, rule_cd, draw_date AS draw_dt
FROM broken
JOIN landed_documents USING (contest_number)
