SELECT
    contest_number,
    generate_subscripts(balls, 1)::int AS draw_order,
    unnest(balls) AS ball_number
FROM landed_documents
