SELECT feed, business_day, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount
FROM (
    FROM payments
    QUALIFY txn_ref IS NULL OR row_number() OVER (PARTITION BY feed, business_day, terminal, amount, txn_ref) = 1
)
GROUP BY ALL
