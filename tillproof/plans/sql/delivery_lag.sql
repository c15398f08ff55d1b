WITH lags AS (
    SELECT feed, amount, (received_at::DATE - business_day)::INTEGER AS lag_days,
           cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS cumulative_share
    FROM payments
)
SELECT feed, lag_days, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount, cumulative_share
FROM lags
GROUP BY ALL
