SELECT
    evens.k AS even_qtty,
    odds.k AS odd_qtty,
    count(seq) AS draw_qtty,
    evens.ways * odds.ways / 3268760 AS probability,
    probability * sum(count(seq)) OVER () AS expected_qtty
FROM binomials evens
JOIN binomials odds ON evens.n = 12 AND odds.n = 13 AND evens.k + odds.k = 15
LEFT JOIN complete_draws ON len([b FOR b IN balls IF b % 2 = 0]) = evens.k
GROUP BY evens.k, odds.k, evens.ways, odds.ways
