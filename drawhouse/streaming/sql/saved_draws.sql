-- The readable saves that are complete draws, with their balls as bits.
SELECT *, list_sum([1 << b FOR b IN balls])::int AS bits
FROM saved_documents
WHERE len(balls) = 15 AND list_unique([b FOR b IN balls IF b BETWEEN 1 AND 25]) = 15
