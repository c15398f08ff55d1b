SELECT store, date_trunc('hour', billdate) AS hour_start, count(*) AS tenders, sum(amount)::DECIMAL(18, 2) AS amount,
       count(*) FILTER (received_at > billdate + INTERVAL 1 HOUR) AS late_tenders
FROM tenders
WHERE store IS NOT NULL
GROUP BY ALL
