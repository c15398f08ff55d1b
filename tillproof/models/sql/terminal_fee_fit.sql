WITH fitted AS (
    SELECT terminal, gross, fee, regr_slope(fee, gross) OVER same AS fee_rate,
           regr_intercept(fee, gross) OVER same AS flat_fee
    FROM payments
    WHERE terminal IS NOT NULL AND gross > 0 AND fee IS NOT NULL
    WINDOW same AS (PARTITION BY terminal)
)
SELECT terminal, count(*) AS payments, any_value(fee_rate) AS fee_rate, any_value(flat_fee) AS flat_fee,
       max(fee - (fee_rate * gross + flat_fee)) AS max_overcharge
FROM fitted
GROUP BY terminal
HAVING count(*) >= 10 AND count(DISTINCT gross) >= 2
