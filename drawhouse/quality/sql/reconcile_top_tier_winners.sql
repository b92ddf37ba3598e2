SELECT
    contest_number AS contest_nbr,
    t.winner_count::bigint AS tier_15_winner_qtty,
    count(winner_index) AS municipality_qtty,
    ifnull(sum(m.winner_count), 0)::bigint AS municipality_winner_qtty,
    municipality_winner_qtty - tier_15_winner_qtty AS difference_qtty
FROM bronze_prize_tiers t
LEFT JOIN bronze_winning_municipalities m USING (contest_number)
WHERE prize_tier_number = 15
GROUP BY contest_number, t.winner_count
HAVING difference_qtty != 0
