-- The rows of all five raw tables, with their text as a list.
SELECT 'orders' AS feed, ingest_date, arrived_at,
    list_value(*COLUMNS(* EXCLUDE (ingest_date, arrived_at))) AS cells FROM raw_orders
UNION ALL SELECT 'deliveries', ingest_date, arrived_at,
    list_value(*COLUMNS(* EXCLUDE (ingest_date, arrived_at))) FROM raw_deliveries
UNION ALL SELECT 'inventory', ingest_date, arrived_at,
    list_value(*COLUMNS(* EXCLUDE (ingest_date, arrived_at))) FROM raw_inventory
UNION ALL SELECT 'products', ingest_date, arrived_at,
    list_value(*COLUMNS(* EXCLUDE (ingest_date, arrived_at))) FROM raw_products
UNION ALL SELECT 'stores', ingest_date, arrived_at,
    list_value(*COLUMNS(* EXCLUDE (ingest_date, arrived_at))) FROM raw_stores
