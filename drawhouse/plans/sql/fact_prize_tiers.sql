SELECT
    ('0x' || md5(contest_number || '|' || prize_tier_number)[:13])::bigint AS fact_prize_tier_id,
    contest_number AS dim_contest_id,
    prize_tier_number AS dim_prize_tier_id,
    winner_count AS winner_qtty,
    prize_amount AS prize_amt
FROM bronze_prize_tiers
SEMI JOIN dated_and_placed USING (contest_number)
