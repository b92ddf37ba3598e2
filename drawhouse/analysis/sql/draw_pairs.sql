-- Every ordered pair of two different complete draws.
SELECT a.contest_number AS one, b.contest_number AS other, bit_count(a.bits & b.bits)::int AS shared
FROM complete_draws a
JOIN complete_draws b ON a.seq != b.seq
