SELECT business_day, count(*) AS stores,
       count(*) FILTER (difference > 0) AS short_stores, count(*) FILTER (difference < 0) AS over_stores,
       count(*) FILTER (difference = 0 AND gap <> 0) AS hidden_stores,
       sum(greatest(difference, 0))::DECIMAL(18, 2) AS short_amount,
       sum(least(difference, 0))::DECIMAL(18, 2) AS over_amount,
       bool_or(difference <> 0) AS any_discrepancy
FROM store_days
GROUP BY business_day
