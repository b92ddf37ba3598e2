WITH facts (table_nm, ids) AS (
    SELECT 'fact_contest_summary', list(fact_contest_summary_id) FROM fact_contest_summary
    UNION ALL SELECT 'fact_ball_draws', list(fact_ball_draw_id) FROM fact_ball_draws
    UNION ALL SELECT 'fact_prize_tiers', list(fact_prize_tier_id) FROM fact_prize_tiers
    UNION ALL SELECT 'fact_winning_municipalities', list(fact_winning_municipality_id)
    FROM fact_winning_municipalities
)
SELECT
    table_nm,
    ifnull(len(ids), 0) AS row_qtty,
    ifnull(list_unique(ids), 0)::bigint AS distinct_id_qtty,
    ifnull(list_sum([n FOR n IN map_values(list_histogram(ids)) IF n > 1]), 0)::bigint
        AS colliding_row_qtty,
    list_min(ids) AS min_id,
    list_max(ids) AS max_id,
    row_qtty = distinct_id_qtty AS passed_flg
FROM facts
