WITH per_price AS (
    SELECT
        year(draw_date)::int AS year_nbr,
        prize_tier_number AS prize_tier_nbr,
        count(*) AS contests,
        sum(collected_amount)::double / bet_price::double AS bets,
        sum(winner_count) AS winners
    FROM priced_contests
    JOIN bronze_prize_tiers USING (contest_number)
    WHERE collected_amount > 0 AND prize_tier_number >= 11 AND winner_count IS NOT NULL
    GROUP BY year_nbr, prize_tier_number, bet_price
)
SELECT
    year_nbr,
    prize_tier_nbr,
    sum(contests)::bigint AS contest_qtty,
    sum(bets) AS bet_qtty,
    sum(winners)::bigint AS winner_qtty,
    probability,
    bet_qtty * probability AS expected_winner_qtty,
    winner_qtty / expected_winner_qtty AS observed_ratio
FROM per_price
JOIN overlap_odds ON shared = prize_tier_nbr
GROUP BY year_nbr, prize_tier_nbr, probability
