-- Each order's distinct brands.
SELECT DISTINCT o_orderkey, o_orderdate::date AS day, p_brand
FROM orders
JOIN lineitem ON l_orderkey = o_orderkey
JOIN part ON p_partkey = l_partkey
WHERE p_brand IS NOT NULL
