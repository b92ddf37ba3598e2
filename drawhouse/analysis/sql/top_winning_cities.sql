SELECT
    year(draw_date)::int AS year_nbr,
    (row_number() OVER (PARTITION BY year_nbr ORDER BY sum(won) DESC, state_cd, city_nm))::int
        AS rank_nbr,
    state_cd,
    city_nm,
    sum(winner_count)::bigint AS winner_qtty,
    sum(won)::decimal(28, 2) AS won_amt
FROM (
    SELECT *, winner_count * prize_amt::decimal(28, 2) AS won
    FROM winning_places
    JOIN dated_and_placed USING (contest_number)
    JOIN fact_prize_tiers ON dim_contest_id = contest_number AND dim_prize_tier_id = 15
)
WHERE won IS NOT NULL
GROUP BY year_nbr, state_cd, city_nm
QUALIFY rank_nbr <= 10
