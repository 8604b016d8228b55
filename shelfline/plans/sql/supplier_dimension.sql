SELECT supplier_id, count(DISTINCT order_id) AS order_count,
    count(DISTINCT store_id) AS store_count,
    count(DISTINCT sku_id) AS sku_count, count(is_primary) AS primary_store_count,
    min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM (
    SELECT * FROM raw_orders
    UNION ALL BY NAME SELECT primary_supplier AS supplier_id, true AS is_primary FROM refine_stores
)
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
