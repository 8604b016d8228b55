SELECT order_id, store_id, sku_id, supplier_id, order_date, status, region, format, category,
    quantity_ordered * o.unit_cost AS order_value,
    delivery_count, on_time_count, first_delivery_date, last_delivery_date, lead_days
FROM order_outcomes o
LEFT JOIN refine_stores USING (store_id)
LEFT JOIN product_dimension USING (sku_id)
