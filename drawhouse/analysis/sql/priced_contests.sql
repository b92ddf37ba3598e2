-- The dated contests with the price in force on their day.
SELECT contest_number, draw_date, collected_amount, valid_from, bet_price
FROM landed_documents
ASOF JOIN bet_prices ON draw_date >= valid_from
