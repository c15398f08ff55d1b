SELECT business_day, store,
       CASE WHEN in_pos THEN 'journal' WHEN in_journal THEN 'pos' ELSE 'both' END AS missing_ledger,
       (pos_total + journal_total)::DECIMAL(18, 2) AS booked, received_total AS received, gap
FROM store_days
WHERE gap <> difference
