SELECT
    column_nm,
    sum(share::decimal(9, 4))::decimal(9, 4) AS total_pct,
    ifnull(sum(share::decimal(9, 4)) BETWEEN 99.99 AND 100.01, false) AS passed_flg
FROM ball_frequency
UNPIVOT INCLUDE NULLS (share FOR column_nm IN (COLUMNS(* EXCLUDE (ball_nbr))))
GROUP BY column_nm
