-- The places of winning bets that reach the star schema.
SELECT * FROM place_mentions
SEMI JOIN dated_and_placed USING (contest_number)
WHERE position > 0 AND city_nm IS NOT NULL AND state_cd IS NOT NULL
