WITH ordered AS (SELECT *, count(*) OVER (ORDER BY o_orderkey DESC) - 1 AS later FROM orders),
appearances AS (
    SELECT *, lead(later) OVER (PARTITION BY l_partkey ORDER BY later) - later - 1 AS skipped
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem)
    JOIN ordered ON o_orderkey = l_orderkey
)
SELECT
    p_partkey,
    max(o_orderkey) AS last_orderkey,
    arg_max_null(o_orderdate::date, o_orderkey) AS last_order_dt,
    min(later) AS current_gap_qtty,
    max(skipped) AS max_gap_qtty,
    (200 * sum(skipped) + count(skipped)) // (2 * count(skipped)) / 1e2 AS avg_gap_avg
FROM part
LEFT JOIN appearances ON l_partkey = p_partkey
GROUP BY p_partkey
