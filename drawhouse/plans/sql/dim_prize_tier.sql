SELECT
    prize_tier_number AS dim_prize_tier_id,
    prize_tier_number AS prize_tier_nbr,
    min(strip_accents(upper(trim(prize_tier_description, ' ')))) AS prize_tier_desc
FROM bronze_prize_tiers
GROUP BY prize_tier_number
