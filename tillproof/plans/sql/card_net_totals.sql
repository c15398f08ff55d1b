SELECT store, sum(amount)::DECIMAL(18, 2) AS amount
FROM entries
WHERE feed = 'card_net' AND business_day = DATE '2023-12-28'
GROUP BY store
