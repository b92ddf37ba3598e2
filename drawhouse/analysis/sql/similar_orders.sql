WITH items AS (
    SELECT DISTINCT o_orderkey, o_custkey, o_orderdate::date AS day, l_partkey
    FROM orders
    JOIN lineitem ON l_orderkey = o_orderkey
)
SELECT
    a.o_orderkey AS order_a_key,
    b.o_orderkey AS order_b_key,
    count(*)::int AS shared_part_qtty,
    list(l_partkey ORDER BY l_partkey) AS shared_parts,
    a.o_custkey AS order_a_custkey,
    b.o_custkey AS order_b_custkey,
    a.day AS order_a_dt,
    b.day AS order_b_dt
FROM items a
JOIN items b USING (l_partkey)
WHERE a.o_orderkey < b.o_orderkey
GROUP BY ALL
HAVING count(*) >= 2
