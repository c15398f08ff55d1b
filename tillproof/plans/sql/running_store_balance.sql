SELECT today.store, today.business_day, today.gap, sum(earlier.gap)::DECIMAL(18, 2) AS balance,
       (sum(earlier.gap) FILTER (today.business_day - earlier.business_day <= 6))::DECIMAL(18, 2) AS week_gap
FROM store_days today
JOIN store_days earlier ON earlier.store = today.store AND earlier.business_day <= today.business_day
GROUP BY ALL
