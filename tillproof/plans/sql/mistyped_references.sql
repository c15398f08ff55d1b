-- DuckDB's edit distance counts bytes, which is the same for references in ASCII.
SELECT tender_id, typed.txn_ref, offered.txn_ref AS proposed_ref,
       levenshtein(typed.txn_ref, offered.txn_ref)::INTEGER AS edits
FROM (FROM tenders ANTI JOIN payments USING (txn_ref)) typed
JOIN (FROM payments ANTI JOIN pos_tender USING (txn_ref)) offered USING (store, business_day)
WHERE typed.amount = offered.charged AND edits <= 2
QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY edits, proposed_ref) = 1
