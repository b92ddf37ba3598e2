"""A Spark warehouse for lottery results: landing, star schema, marts, checks and statistics."""
