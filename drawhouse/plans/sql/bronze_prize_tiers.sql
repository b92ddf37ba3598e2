SELECT * EXCLUDE (element_nbr, ordinal) FROM listed_tiers
WHERE prize_tier_number IS NOT NULL
QUALIFY element_nbr = min(element_nbr) OVER (PARTITION BY contest_number, prize_tier_number)
