SELECT
    contest_number, contest_number || '.json' AS file_name, draw_date, collected_amount, balls,
    len(tiers)::int AS tier_qtty, len(municipalities)::int AS municipality_qtty
FROM latest_documents
