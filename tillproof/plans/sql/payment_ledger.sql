SELECT feed, terminal, store, business_day, paid_at, amount, txn_ref, received_at FROM payments
