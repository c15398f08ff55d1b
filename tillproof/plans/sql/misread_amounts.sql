WITH compared AS (
    SELECT feed, store, cell, plain, if(feed = 'wallet', token_sum, coalesce(number, 0)) AS counted
    FROM (SELECT feed, store, unnest(cells) AS cell FROM payments) JOIN readings USING (cell)
)
SELECT feed, store, CASE WHEN cell LIKE '%,%' THEN 'comma' WHEN cell LIKE '%-%' THEN 'sign' ELSE 'other' END AS cause,
       count(*) AS cells, sum(counted)::DECIMAL(18, 2) AS counted_amount, sum(plain)::DECIMAL(18, 2) AS plain_amount
FROM compared
WHERE counted <> plain
GROUP BY ALL
