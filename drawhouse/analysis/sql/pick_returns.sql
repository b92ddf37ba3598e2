WITH played AS (SELECT * FROM complete_draws JOIN priced_contests USING (contest_number)),
bets AS (
    SELECT pick_id, contest_number, bet_price, len(list_intersect(chosen, balls)) AS hits
    FROM valid_picks
    LEFT JOIN played ON true
    WHERE len(chosen) = 15
)
SELECT
    pick_id,
    count(bet_price) AS contest_qtty,
    ifnull(sum(bet_price), 0)::decimal(28, 2) AS spent_amt,
    count(*) FILTER (hits = 11) AS hits_11_qtty,
    count(*) FILTER (hits = 12) AS hits_12_qtty,
    count(*) FILTER (hits = 13) AS hits_13_qtty,
    count(*) FILTER (hits = 14) AS hits_14_qtty,
    count(*) FILTER (hits = 15) AS hits_15_qtty,
    ifnull(sum(prize_amount), 0)::decimal(28, 2) AS won_amt
FROM bets
LEFT JOIN bronze_prize_tiers t
    ON t.contest_number = bets.contest_number AND prize_tier_number = hits AND hits >= 11
GROUP BY pick_id
