SELECT feed, txn_ref, terminal, business_day, amount, received_at, count(*) OVER same AS versions,
       min(amount) OVER same <> max(amount) OVER same AS corrected
FROM payments
WHERE txn_ref IS NOT NULL
WINDOW same AS (PARTITION BY feed, txn_ref)
QUALIFY row_number() OVER (same ORDER BY received_at DESC, amount DESC, business_day DESC, terminal NULLS LAST) = 1
