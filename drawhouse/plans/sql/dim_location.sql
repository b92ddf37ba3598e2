SELECT DISTINCT dim_location_id, location_nm, city_nm, state_cd FROM place_mentions
