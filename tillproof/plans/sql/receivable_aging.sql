WITH debts AS (
    SELECT store, gap, DATE '2024-01-07' - business_day AS age,
           greatest(least(gap, sum(greatest(gap, 0)) OVER (PARTITION BY store ORDER BY business_day)
                               + sum(least(gap, 0)) OVER (PARTITION BY store)), 0) AS unpaid
    FROM store_days
    WHERE business_day <= DATE '2024-01-07'
)
SELECT store, sum(if(age <= 2, unpaid, 0))::DECIMAL(18, 2) AS days_0_2,
       sum(if(age BETWEEN 3 AND 7, unpaid, 0))::DECIMAL(18, 2) AS days_3_7,
       sum(if(age BETWEEN 8 AND 14, unpaid, 0))::DECIMAL(18, 2) AS days_8_14,
       sum(if(age >= 15, unpaid, 0))::DECIMAL(18, 2) AS days_15_up,
       (sum(unpaid) - sum(gap))::DECIMAL(18, 2) AS credit
FROM debts
GROUP BY store
