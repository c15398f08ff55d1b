SELECT admsite_code, store, bill_id, mopdesc, txn_ref, amount, min(tender_id) AS first_tender_id,
       count(*) AS postings, (sum(amount) - amount)::DECIMAL(18, 2) AS overbooked
FROM tenders
WHERE txn_ref IS NOT NULL
GROUP BY admsite_code, store, bill_id, mopdesc, txn_ref, amount
HAVING count(*) > 1
