WITH refused (table_nm, column_nm, value_desc) AS (
    SELECT 'bronze_prize_tiers', 'prize_tier_number', prize_tier_number::varchar
    FROM bronze_prize_tiers
    WHERE prize_tier_number NOT BETWEEN 11 AND 15
    UNION ALL
    SELECT 'dim_prize_tier', 'prize_tier_nbr', prize_tier_nbr::varchar
    FROM dim_prize_tier
    WHERE prize_tier_nbr NOT BETWEEN 11 AND 15
    UNION ALL
    SELECT 'dim_location', 'location_nm', location_nm
    FROM dim_location
    WHERE location_nm NOT IN (SELECT venue_nm FROM venue_aliases)
        AND location_nm NOT IN ('---NAO INFORMADO---', '---NAO SE APLICA---')
)
SELECT *, count(*) AS row_qtty FROM refused GROUP BY ALL
