WITH sold AS (
    SELECT valid_from, s.collected_amount, paid
    FROM settled_contests s
    JOIN priced_contests USING (contest_number)
)
SELECT
    valid_from,
    lead(valid_from) OVER (ORDER BY valid_from) - 1 AS valid_to,
    bet_price,
    count(paid) AS contest_qtty,
    ifnull(sum(collected_amount), 0)::decimal(28, 2) AS collected_amt,
    ifnull(sum(paid), 0)::decimal(28, 2) AS paid_amt,
    bet_price::double * sum(paid)::double / sum(collected_amount)::double AS expected_return,
    expected_return - bet_price::double AS expected_gain
FROM bet_prices
LEFT JOIN sold USING (valid_from)
GROUP BY valid_from, bet_price
