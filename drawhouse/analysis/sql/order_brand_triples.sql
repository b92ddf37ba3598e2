WITH brands AS (SELECT DISTINCT p_brand FROM part WHERE p_brand IS NOT NULL),
possible AS (
    SELECT a.p_brand AS brand_1, b.p_brand AS brand_2, c.p_brand AS brand_3
    FROM brands a, brands b, brands c
    WHERE brand_1 < brand_2 AND brand_2 < brand_3
),
bought AS (
    SELECT o_orderkey, a.p_brand AS brand_1, b.p_brand AS brand_2, c.p_brand AS brand_3
    FROM order_brands a
    JOIN order_brands b USING (o_orderkey)
    JOIN order_brands c USING (o_orderkey)
),
history AS (SELECT nullif(count(DISTINCT o_orderkey), 0) AS baskets FROM order_brands)
SELECT
    brand_1, brand_2, brand_3,
    count(o_orderkey) AS together_qtty,
    (2000000 * together_qtty + baskets) // (2 * baskets) / 1e4 AS together_pct
FROM possible
CROSS JOIN history
LEFT JOIN bought USING (brand_1, brand_2, brand_3)
GROUP BY brand_1, brand_2, brand_3, baskets
