SELECT
    count(*) AS contest_qtty,
    3003 * count(*) AS expected_total,
    (SELECT sum(together_qtty)::bigint FROM ball_quintets) AS actual_total,
    (SELECT sum(together_qtty) FROM ball_quintets) = 3003 * count(*) AS passed_flg
FROM dated_and_placed
