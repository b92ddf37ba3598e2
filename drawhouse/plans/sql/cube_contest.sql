SELECT
    contest_nbr,
    date_dt AS draw_dt,
    day_of_week_nm AS draw_day_of_week_nm,
    year_nbr AS draw_year_nbr,
    month_nbr AS draw_month_nbr,
    holiday_flg AS draw_holiday_flg,
    holiday_nm AS draw_holiday_nm,
    strptime(next_draw_dim_date_id::varchar, '%Y%m%d')::date AS next_draw_dt,
    dim_location.* EXCLUDE (dim_location_id),
    dim_contest.* EXCLUDE (
        dim_contest_id, contest_nbr, draw_dim_date_id, next_draw_dim_date_id, dim_location_id
    ),
    drawn AS balls_draw_order,
    list_sort(drawn) AS balls_sorted,
    tier[15].winners AS tier_15_winner_qtty, tier[15].prize AS tier_15_prize_amt,
    tier[14].winners AS tier_14_winner_qtty, tier[14].prize AS tier_14_prize_amt,
    tier[13].winners AS tier_13_winner_qtty, tier[13].prize AS tier_13_prize_amt,
    tier[12].winners AS tier_12_winner_qtty, tier[12].prize AS tier_12_prize_amt,
    tier[11].winners AS tier_11_winner_qtty, tier[11].prize AS tier_11_prize_amt,
    list_sum([t.winners FOR t IN map_values(tier)])::bigint AS winner_total_qtty,
    len(won_in) AS tier_15_winning_municipality_qtty,
    won_in AS tier_15_winning_locations,
    fact_contest_summary.* EXCLUDE (fact_contest_summary_id, dim_contest_id)
FROM dim_contest
JOIN contest_lists USING (contest_nbr)
JOIN dim_location USING (dim_location_id)
JOIN fact_contest_summary USING (dim_contest_id)
JOIN dim_date ON dim_date_id = draw_dim_date_id
WHERE len(drawn) > 0 AND cardinality(tier) > 0
