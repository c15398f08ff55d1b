WITH days AS (
    SELECT store, business_day, sum(amount)::DECIMAL(18, 2) AS received
    FROM payments
    WHERE store IS NOT NULL
    GROUP BY ALL
),
centred AS (SELECT *, median(received::DECIMAL(20, 4)) OVER (PARTITION BY store) AS median_received FROM days)
SELECT *, (median(abs(received - median_received)) OVER (PARTITION BY store))::DECIMAL(20, 4) AS typical_deviation
FROM centred
QUALIFY count(*) OVER (PARTITION BY store) >= 7 AND typical_deviation > 0
    AND abs(received - median_received) > 5 * typical_deviation
