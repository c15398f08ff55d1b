WITH known AS (SELECT feed, terminal, store FROM homes UNION SELECT feed, terminal, store FROM payments),
typed AS (
    SELECT feed, terminal, store, 'listed' AS basis, 2 AS precedence, row_no FROM listings WHERE store <> '0x2a'
    UNION ALL
    SELECT feed, terminal, min(store), 'repaired_id', 3, 0 FROM (@terminal_id_repairs)
    WHERE store <> '0x2a' GROUP BY feed, terminal HAVING count(DISTINCT store) = 1
),
options AS (
    SELECT feed, terminal, likely_store AS store, 'evidence' AS basis, 1 AS precedence, 0 AS row_no
    FROM (@terminal_store_evidence) WHERE votes >= 3 AND votes > all_votes / 2
    UNION ALL
    SELECT feed, terminal, coalesce(suggestion, store), basis, precedence, row_no
    FROM typed LEFT JOIN (@store_name_suggestions) USING (store)
    UNION ALL
    SELECT feed, terminal, NULL, 'unresolved', 4, 0 FROM known
),
paid AS (SELECT feed, terminal, sum(amount) AS amount FROM payments GROUP BY ALL)
SELECT feed, terminal, options.store, known.store AS old_store, basis,
       options.store IS DISTINCT FROM known.store AS changed,
       if(changed, coalesce(amount, 0), 0)::DECIMAL(18, 2) AS moved_amount
FROM known JOIN options USING (feed, terminal) LEFT JOIN paid USING (feed, terminal)
QUALIFY row_number() OVER (PARTITION BY feed, terminal ORDER BY precedence, row_no) = 1
