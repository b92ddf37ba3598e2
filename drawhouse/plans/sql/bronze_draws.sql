SELECT * EXCLUDE (balls, sorted_balls, tiers, municipalities) FROM landed_documents
