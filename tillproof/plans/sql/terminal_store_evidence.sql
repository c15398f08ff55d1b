WITH tally AS (
    SELECT feed, terminal, payments.store AS home_store, tenders.store AS likely_store,
           count(DISTINCT txn_ref) AS votes
    FROM payments JOIN tenders USING (txn_ref, business_day)
    WHERE terminal IS NOT NULL AND tenders.store IS NOT NULL
    GROUP BY ALL
)
SELECT feed, terminal, likely_store, votes, (sum(votes) OVER (PARTITION BY feed, terminal))::BIGINT AS all_votes,
       home_store,
       CASE WHEN home_store = likely_store THEN 'confirmed' WHEN home_store <> likely_store THEN 'conflict'
            ELSE 'unmapped' END AS verdict
FROM tally
QUALIFY row_number() OVER (PARTITION BY feed, terminal ORDER BY votes DESC, likely_store) = 1
