WITH counted AS (
    SELECT business_day, listing.store, feed, terminal AS account, amount, row_no AS listing
    FROM payments JOIN applied_listings listing USING (feed, terminal)
    WHERE usable
    UNION ALL SELECT business_day, store, 'pos', admsite_code::VARCHAR, amount, 0 FROM tenders
    UNION ALL SELECT business_day, store, 'journal', store, amount, 0 FROM postings
),
per_listing AS (SELECT * EXCLUDE (amount), count(*) AS entries, sum(amount) AS taken FROM counted GROUP BY ALL)
SELECT business_day, store, feed, account, entries, taken::DECIMAL(18, 2) AS amount,
       sum(taken)::DECIMAL(18, 2) AS reported
FROM per_listing
WHERE store IS NOT NULL
GROUP BY ALL
