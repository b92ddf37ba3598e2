-- C(n, k) for n up to 25.
SELECT n::int AS n, k::int AS k,
    (factorial(n::int) // factorial(k::int) // factorial((n - k)::int))::bigint AS ways
FROM range(26) tops (n), unnest(range(n + 1)) bottoms (k)
