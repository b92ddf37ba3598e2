-- DuckDB has no compatibility decomposition, so the feed's few such characters are spelled out.
WITH named AS (
    SELECT DISTINCT
        try_strptime(holiday_date, '%Y-%m-%d')::date AS holiday_date,
        holiday_name
            .replace('ﬁ', 'fi').replace('º', 'o').replace(chr(160), ' ')
            .strip_accents()
            .regexp_replace('[^[:ascii:]]', '', 'g')
            .regexp_replace('^\s+|\s+\z', '', 'g')
            .upper() AS name
    FROM holiday_feed
    WHERE holiday_name IS NOT NULL
)
SELECT holiday_date, string_agg(name, ' / ' ORDER BY name) AS holiday_name
FROM named
WHERE year(holiday_date) BETWEEN 2003 AND 2027
GROUP BY holiday_date
