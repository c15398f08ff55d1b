SELECT today.store, today.business_day, today.difference, min(later.business_day) AS reversed_on
FROM report today
JOIN report later ON later.store = today.store AND later.difference = -today.difference
WHERE today.difference <> 0 AND later.business_day - today.business_day BETWEEN 1 AND 3
GROUP BY ALL
