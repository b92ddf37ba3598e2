-- Every five-ball combination, as a list and as bits.
WITH balls AS (SELECT range::int AS n FROM range(1, 26))
SELECT
    [a.n, b.n, c.n, d.n, e.n] AS quintet,
    (1 << a.n) + (1 << b.n) + (1 << c.n) + (1 << d.n) + (1 << e.n) AS quintet_bits
FROM balls a, balls b, balls c, balls d, balls e
WHERE a.n < b.n AND b.n < c.n AND c.n < d.n AND d.n < e.n
