SELECT store, row_number() OVER (ORDER BY store) AS record_no, * EXCLUDE (business_day, store)
FROM report
WHERE business_day = DATE '2023-12-28'
