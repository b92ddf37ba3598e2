-- The contests with sales whose five tiers are all fully known, with what they paid.
SELECT
    contest_number,
    collected_amount,
    sum(winner_count * prize_amount::decimal(28, 2))::decimal(28, 2) AS paid
FROM landed_documents
JOIN bronze_prize_tiers USING (contest_number)
WHERE collected_amount > 0 AND prize_tier_number BETWEEN 11 AND 15
GROUP BY ALL
HAVING count(winner_count) = 5 AND count(prize_amount) = 5
