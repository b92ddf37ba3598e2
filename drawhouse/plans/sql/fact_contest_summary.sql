SELECT
    ('0x' || md5(contest_number::varchar)[:13])::bigint AS fact_contest_summary_id,
    contest_number AS dim_contest_id,
    collected_amount AS collected_amt,
    accumulated_amount_0_5 AS accumulated_amt,
    special_accumulated_amount AS special_accumulated_amt,
    next_accumulated_amount AS next_accumulated_amt,
    next_estimated_prize AS next_estimated_prize_amt,
    guarantee_fund_balance AS guarantee_fund_balance_amt,
    total_prize_tier_one_amount AS total_prize_tier_one_amt
FROM dated_and_placed
