WITH lone_tenders AS (FROM tenders QUALIFY count(*) OVER (PARTITION BY txn_ref) = 1),
lone_times AS (
    SELECT txn_ref, min(paid_at) AS paid_at FROM payments GROUP BY txn_ref HAVING count(DISTINCT paid_at) = 1
),
offsets AS (
    SELECT admsite_code, store, date_diff('second', paid_at, billdate) AS ahead
    FROM lone_tenders JOIN lone_times USING (txn_ref)
)
SELECT admsite_code, store, count(*) AS pairs, quantile_disc(ahead, 0.1) AS ahead_p10,
       quantile_disc(ahead, 0.5) AS ahead_p50, quantile_disc(ahead, 0.9) AS ahead_p90
FROM offsets
WHERE admsite_code IS NOT NULL
GROUP BY ALL
