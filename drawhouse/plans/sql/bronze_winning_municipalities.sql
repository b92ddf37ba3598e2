SELECT
    contest_number,
    generate_subscripts(municipalities, 1)::int AS winner_index,
    unnest(municipalities) ->> 'uf' AS state,
    unnest(municipalities) ->> 'municipio' AS city,
    try_cast(unnest(municipalities) ->> 'ganhadores' AS int) AS winner_count
FROM landed_documents
