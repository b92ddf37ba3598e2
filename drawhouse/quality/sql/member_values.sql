-- One row per landed contest and member, with the typed value as JSON text.
WITH typed AS (
    SELECT * REPLACE (
        ARRAY(
            SELECT t FROM listed_tiers t
            WHERE t.contest_number = d.contest_number
            ORDER BY element_nbr
        ) AS tiers,
        ARRAY(
            SELECT m FROM bronze_winning_municipalities m
            WHERE m.contest_number = d.contest_number
            ORDER BY winner_index
        ) AS municipalities
    )
    FROM landed_documents d
)
SELECT contest_number, member.key AS member_nm, member.value::varchar AS typed_value
FROM (SELECT contest_number, to_json(typed) AS members FROM typed), json_each(members) member
