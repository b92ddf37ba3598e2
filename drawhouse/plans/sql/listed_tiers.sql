-- Every element of every list of tiers.
SELECT
    contest_number,
    element_nbr,
    try_cast(regexp_extract(tier ->> 'descricaoFaixa', '[0-9]+') AS int) AS prize_tier_number,
    tier ->> 'descricaoFaixa' AS prize_tier_description,
    try_cast(tier ->> 'faixa' AS int) AS ordinal,
    try_cast(tier ->> 'numeroDeGanhadores' AS int) AS winner_count,
    try_cast(tier ->> 'valorPremio' AS decimal(18, 2)) AS prize_amount
FROM (
    SELECT contest_number, generate_subscripts(tiers, 1) AS element_nbr, unnest(tiers) AS tier
    FROM landed_documents
)
