WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY o_orderkey DESC) AS age, max(day) OVER () AS last_day
    FROM order_brands
),
windowed AS (
    SELECT
        p_brand AS sold,
        unnest(
            ['b' || n FOR n IN [1, 2, 3, 5, 10, 15, 25] IF age <= n]
            || ['y' || n FOR n IN [1, 2, 3, 5, 10] IF day >= last_day - to_years(n)]
            || ['all']
        ) AS span
    FROM aged
),
brands AS (SELECT DISTINCT p_brand FROM part WHERE p_brand IS NOT NULL),
shares AS (
    SELECT
        p_brand,
        span,
        (2000000 * count(*) FILTER (sold = p_brand) + count(*)) // (2 * count(*)) / 1e4 AS pct
    FROM brands, windowed
    GROUP BY p_brand, span
)
SELECT
    p_brand,
    pct['b1'] AS last_basket_pct,
    pct['b2'] AS last_2_baskets_pct,
    pct['b3'] AS last_3_baskets_pct,
    pct['b5'] AS last_5_baskets_pct,
    pct['b10'] AS last_10_baskets_pct,
    pct['b15'] AS last_15_baskets_pct,
    pct['b25'] AS last_25_baskets_pct,
    pct['y1'] AS last_1_year_pct,
    pct['y2'] AS last_2_years_pct,
    pct['y3'] AS last_3_years_pct,
    pct['y5'] AS last_5_years_pct,
    pct['y10'] AS last_10_years_pct,
    pct['all'] AS total_pct
FROM brands
LEFT JOIN (SELECT p_brand, map(list(span), list(pct)) AS pct FROM shares GROUP BY p_brand)
    USING (p_brand)
