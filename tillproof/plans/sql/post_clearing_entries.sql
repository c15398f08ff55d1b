WITH posted AS (
    SELECT received_at, business_day, store, feed AS account, amount FROM entries WHERE feed NOT IN ('pos', 'journal')
    UNION ALL
    SELECT received_at, business_day, store, 'receivable', -amount FROM entries WHERE feed IN ('pos', 'journal')
    UNION ALL
    SELECT received_at, business_day, store, 'fees', fee FROM payments WHERE fee IS NOT NULL AND store IS NOT NULL
),
balanced AS (FROM posted UNION ALL SELECT received_at, business_day, store, 'suspense', -amount FROM posted)
SELECT received_at::DATE AS posting_day, business_day, store, account, sum(amount)::DECIMAL(18, 2) AS amount
FROM balanced
GROUP BY ALL
HAVING sum(amount) <> 0
