SELECT feed, terminal, paid_at AS silent_from,
       lead(paid_at) OVER (PARTITION BY feed, terminal ORDER BY paid_at) AS silent_until
FROM payments
WHERE terminal IS NOT NULL AND paid_at IS NOT NULL
QUALIFY silent_until > silent_from + INTERVAL 48 HOUR
