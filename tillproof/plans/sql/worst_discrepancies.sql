SELECT business_day,
       (row_number() OVER (PARTITION BY business_day ORDER BY abs(difference) DESC, store))::INTEGER AS place,
       store, difference,
       abs(difference)::DOUBLE / (sum(abs(difference)) OVER (PARTITION BY business_day))::DOUBLE AS day_share
FROM report
WHERE difference <> 0
QUALIFY place <= 10
