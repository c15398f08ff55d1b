SELECT store, sum(amount)::DECIMAL(18, 2) AS amount, max(billdate) AS latest_ts
FROM tenders
WHERE business_day = DATE '2023-12-28' AND store IS NOT NULL
GROUP BY store
