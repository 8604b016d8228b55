SELECT order_id, store_id, sku_id, supplier_id, quantity_ordered, unit_cost,
    order_date_refined AS order_date, expected_delivery_date_refined AS expected_delivery_date,
    status, ingest_date
FROM typed_orders
WHERE recency = 1 AND order_id IS NOT NULL
