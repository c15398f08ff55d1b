SELECT * EXCLUDE (business_day) FROM report WHERE business_day = DATE '2023-12-28'
