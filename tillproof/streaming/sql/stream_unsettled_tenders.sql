SELECT tender_id, admsite_code, txn_ref, amount, billdate + INTERVAL 72 HOUR AS due_at
FROM tenders
WHERE txn_ref IS NOT NULL
  AND billdate + INTERVAL 72 HOUR < (SELECT max(received_at) FROM payments)
  AND NOT EXISTS (
      FROM payments
      WHERE payments.txn_ref = tenders.txn_ref
        AND payments.received_at BETWEEN billdate AND billdate + INTERVAL 72 HOUR
  )
