SELECT * EXCLUDE (quantity_text, cost_text)
FROM (SELECT DISTINCT * EXCLUDE (ingest_date, arrived_at, recency) FROM typed_orders)
