SELECT feed, terminal, homes.store, count(*) FILTER (business_day = DATE '2023-12-28') > 0 AS active,
       max(business_day) AS last_day, min(DATE '2023-12-28' - business_day)::INTEGER AS idle_days
FROM homes LEFT JOIN (FROM payments WHERE business_day <= DATE '2023-12-28') USING (feed, terminal)
GROUP BY ALL
