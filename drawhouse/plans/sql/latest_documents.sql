-- The typed members of each contest's latest readable save.
SELECT * FROM saved_documents WHERE save_id IN (SELECT save_id FROM latest_saves)
