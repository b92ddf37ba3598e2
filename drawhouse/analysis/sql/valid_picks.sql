-- The picks that hold nothing but balls, without their repeats.
SELECT pick_id, list_distinct(picked) AS chosen
FROM ball_picks
WHERE len(picked) > 0 AND len([b FOR b IN picked IF b BETWEEN 1 AND 25]) = len(picked)
