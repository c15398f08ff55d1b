WITH staged AS (
    SELECT feed, 'filtered' AS stage, business_day, amount FROM payments
    UNION ALL SELECT 'pos', 'filtered', business_day, amount FROM tenders
    UNION ALL SELECT feed, 'joined', business_day, amount FROM payments JOIN applied_listings USING (feed, terminal)
    UNION ALL SELECT 'pos', 'joined', business_day, amount FROM tenders WHERE known_site
    UNION ALL SELECT feed, 'grouped', business_day, amount FROM entries
)
SELECT feed, stage, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM (VALUES ('card_net'), ('card_split'), ('finance'), ('wallet'), ('pos')) AS feeds(feed)
CROSS JOIN (VALUES ('filtered'), ('joined'), ('grouped')) AS stages(stage)
LEFT JOIN (FROM staged WHERE business_day = DATE '2023-12-28') USING (feed, stage)
GROUP BY feed, stage
