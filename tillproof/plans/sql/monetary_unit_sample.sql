WITH laid_out AS (
    SELECT tender_id, amount, (sum(abs(amount)) OVER (ORDER BY tender_id))::DECIMAL(18, 2) AS running_amount
    FROM tenders
),
all_marks AS (SELECT unnest(generate_series(25000, ceil(max(running_amount))::BIGINT, 50000)) AS mark FROM laid_out)
SELECT tender_id, amount, running_amount, count(*) AS marks
FROM laid_out JOIN all_marks ON mark > running_amount - abs(amount) AND mark <= running_amount
GROUP BY ALL
