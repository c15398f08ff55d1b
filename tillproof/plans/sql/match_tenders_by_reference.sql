WITH chosen AS (
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY txn_ref ORDER BY received_at, feed, amount, terminal NULLS LAST) = 1
)
SELECT tender_id, tenders.store,
       CASE WHEN tenders.txn_ref IS NULL THEN 'no_reference'
            WHEN feed IS NULL THEN 'unsettled'
            WHEN NOT coalesce(tenders.store = chosen.store, false) THEN 'other_store'
            WHEN tenders.amount <> chosen.amount THEN 'amount_differs'
            ELSE 'matched' END AS status,
       feed, chosen.store AS paid_store, chosen.amount AS paid_amount
FROM tenders LEFT JOIN chosen USING (txn_ref)
