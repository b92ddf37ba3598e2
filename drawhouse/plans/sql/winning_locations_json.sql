SELECT contest_nbr, len(won_in) AS location_qtty, to_json(won_in)::varchar AS locations_json
FROM contest_lists
