SELECT * EXCLUDE (ingest_date, arrived_at, recency, quantity_text, cost_text) FROM typed_orders
