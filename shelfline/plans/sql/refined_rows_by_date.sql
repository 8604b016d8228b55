SELECT feed, ingest_date, count(*) AS row_count
FROM (
    SELECT 'orders' AS feed, ingest_date FROM raw_orders
    UNION ALL SELECT 'deliveries', ingest_date FROM typed_deliveries
    UNION ALL SELECT 'inventory', ingest_date FROM raw_inventory
)
GROUP BY ALL
