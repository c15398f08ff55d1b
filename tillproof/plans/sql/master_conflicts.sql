WITH listed AS (
    SELECT feed, terminal, count(*) AS listings, count(DISTINCT store) AS stores, count(*) FILTER (usable) AS usable
    FROM listings
    GROUP BY ALL
),
paid AS (SELECT feed, terminal, sum(amount) AS total FROM payments GROUP BY ALL)
SELECT feed, terminal, listings, stores, store AS home_store, coalesce(total, 0)::DECIMAL(18, 2) AS amount,
       if(feed IN ('card_split', 'finance') AND usable > 1, amount * (usable - 1), 0)::DECIMAL(18, 2) AS double_counted
FROM listed JOIN homes USING (feed, terminal) LEFT JOIN paid USING (feed, terminal)
WHERE listings >= 2
