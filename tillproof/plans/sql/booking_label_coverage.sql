WITH bookings(source_table, booking_label, entry_type, amount) AS (
    SELECT 'pos_tender', mopdesc, NULL, baseamt FROM pos_tender
    UNION ALL
    SELECT 'pos_export', if(mop IN (FROM blanks), NULL, mop), NULL, number
    FROM pos_export LEFT JOIN readings ON cell = collection_amt
    UNION ALL
    SELECT 'journal_export', if(ledger IN (FROM blanks), NULL, ledger),
           if(entry_type_long IN (FROM blanks), NULL, entry_type_long), number
    FROM journal_export LEFT JOIN readings ON cell = balance_sum
),
labelled AS (
    SELECT *, concat_ws('|', booking_label, entry_type) AS exact,
           translate(concat_ws('|', trim(booking_label, ' '), trim(entry_type, ' ')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose,
           if(source_table = 'journal_export', ['Credit Card Receivable|POS Journal'],
              ['Credit Card', 'Paytm_EDC_1']) AS wanted
    FROM bookings
)
SELECT source_table, booking_label, entry_type,
       CASE WHEN list_contains(wanted, exact) THEN 'counted'
            WHEN list_contains([lower(name) FOR name IN wanted], loose) THEN 'near_miss' ELSE 'other' END AS status,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM labelled
GROUP BY ALL
