WITH members AS (
    SELECT
        member.key AS member_nm,
        CASE member.type
            WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number'
        END AS kind,
        CASE
            WHEN kind = 'number' THEN member.value::double::varchar
            WHEN kind IN ('text', 'boolean') THEN member.value::varchar
        END AS simple_value
    FROM landed_draws, json_each(payload) member
)
SELECT
    member_nm,
    (SELECT count(*) FROM landed_draws) - count(*) AS absent_qtty,
    count(*) FILTER (kind = 'null') AS null_qtty,
    count(*) FILTER (kind = 'text') AS text_qtty,
    count(*) FILTER (kind = 'number') AS number_qtty,
    count(*) FILTER (kind = 'boolean') AS boolean_qtty,
    count(*) FILTER (kind = 'nested') AS nested_qtty,
    count(DISTINCT simple_value) AS distinct_qtty,
    nested_qtty = 0 AND distinct_qtty <= 1 AS uninformative_flg
FROM members
GROUP BY member_nm
