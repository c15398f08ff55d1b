WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY business_day, feed, terminal, amount, txn_ref) AS copy_no
    FROM payments
)
SELECT business_day, store, difference,
       (coalesce(sum(amount), 0) - received_total)::DECIMAL(18, 2) AS listing_part,
       sum(if(copy_no > 1 AND txn_ref IS NOT NULL, -amount, 0))::DECIMAL(18, 2) AS repeat_part,
       coalesce(sum(fee), 0)::DECIMAL(18, 2) AS fee_part,
       (difference - listing_part - repeat_part - fee_part)::DECIMAL(18, 2) AS unexplained
FROM report LEFT JOIN numbered USING (business_day, store)
WHERE difference <> 0
GROUP BY business_day, store, difference, received_total
