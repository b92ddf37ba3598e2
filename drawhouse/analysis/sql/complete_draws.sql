-- The landed contests with 15 different balls, those balls as bits, and their place in the order.
SELECT
    *,
    list_sum([1 << b FOR b IN balls])::int AS bits,
    row_number() OVER (ORDER BY contest_number) AS seq
FROM landed_documents
WHERE len(balls) = 15 AND list_unique([b FOR b IN balls IF b BETWEEN 1 AND 25]) = 15
