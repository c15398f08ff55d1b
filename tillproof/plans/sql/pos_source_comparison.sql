SELECT business_day, store, sum(in_database)::DECIMAL(18, 2) AS database_amount,
       sum(in_export)::DECIMAL(18, 2) AS export_amount,
       (coalesce(database_amount, 0) - coalesce(export_amount, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN count(in_export) = 0 THEN 'database_only' WHEN count(in_database) = 0 THEN 'export_only'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT business_day, store, amount AS in_database, NULL AS in_export FROM tenders WHERE store IS NOT NULL
    UNION ALL SELECT business_day, store, NULL, amount FROM takings
)
GROUP BY business_day, store
