-- The chance that two fair draws share a number of balls.
SELECT hit.k AS shared, hit.ways * miss.ways / 3268760 AS probability
FROM binomials hit
JOIN binomials miss ON hit.n = 15 AND miss.n = 10 AND hit.k + miss.k = 15
