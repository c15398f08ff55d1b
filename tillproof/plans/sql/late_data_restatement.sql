SELECT business_day, store, if(old.edition IS NULL, 'inserted', 'updated') AS change_kind,
       old.received_total AS old_received, changed.received_total AS new_received,
       old.difference AS old_difference, changed.difference AS new_difference
FROM (
    FROM report
    EXCEPT SELECT * EXCLUDE (edition, in_pos, in_journal, gap) FROM editions WHERE edition = 'published'
) changed
LEFT JOIN (FROM editions WHERE edition = 'published') old USING (business_day, store)
WHERE business_day <= DATE '2023-12-28'
