-- The documents that make it into the star schema, with the special-draw flag.
SELECT
    *,
    CASE
        WHEN special_contest_indicator = 2 THEN true
        WHEN year(draw_date) < 2013 OR month(draw_date) != 9 THEN false
        ELSE special_accumulated_amount IS NOT DISTINCT FROM 0
    END AS is_special
FROM landed_documents
WHERE draw_date IS NOT NULL AND draw_location IS NOT NULL AND draw_city_state IS NOT NULL
