SELECT feed, terminal,
       CASE WHEN terminal IS NULL THEN 'no_terminal' WHEN listed THEN 'no_store' ELSE 'unlisted' END AS reason,
       count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount,
       min(business_day) AS first_day, max(business_day) AS last_day
FROM (FROM payments ANTI JOIN (FROM applied_listings WHERE usable) USING (feed, terminal))
LEFT JOIN (SELECT feed, terminal, true AS listed FROM homes) USING (feed, terminal)
GROUP BY ALL
