SELECT store, business_day, amount, coalesce(booked, 0) AS tenders, coalesce(paid, 0) AS payments,
       (amount * (coalesce(booked, 0) - coalesce(paid, 0)))::DECIMAL(18, 2) AS open_amount
FROM (SELECT store, business_day, amount, count(*) AS booked FROM tenders GROUP BY ALL)
FULL JOIN (SELECT store, business_day, amount, count(*) AS paid FROM payments GROUP BY ALL)
    USING (store, business_day, amount)
WHERE store IS NOT NULL AND booked IS DISTINCT FROM paid
