SELECT grain, if(grain IN ('store_month', 'month'), date_trunc('month', business_day)::DATE, NULL) AS month_start,
       if(grain IN ('store_month', 'store'), store, NULL) AS store,
       sum(pos_total + journal_total)::DECIMAL(18, 2) AS booked, sum(received_total)::DECIMAL(18, 2) AS received,
       sum(difference)::DECIMAL(18, 2) AS difference, count(*) FILTER (difference <> 0) AS unbalanced_days
FROM report, (VALUES ('store_month'), ('store'), ('month'), ('all')) AS grains(grain)
GROUP BY 1, 2, 3
