SELECT relation, order_id, store_id, sku_id, count(*) AS row_count
FROM (
    SELECT 'deliveries_orders' AS relation, order_id
    FROM refine_deliveries ANTI JOIN refine_orders USING (order_id)
    UNION ALL BY NAME SELECT 'orders_stores' AS relation, store_id
    FROM refine_orders ANTI JOIN refine_stores USING (store_id)
    UNION ALL BY NAME SELECT 'inventory_stores' AS relation, store_id
    FROM refine_inventory ANTI JOIN refine_stores USING (store_id)
    UNION ALL BY NAME SELECT 'orders_products' AS relation, sku_id
    FROM refine_orders ANTI JOIN refine_products USING (sku_id)
    UNION ALL BY NAME SELECT 'inventory_products' AS relation, sku_id
    FROM refine_inventory ANTI JOIN refine_products USING (sku_id)
    UNION ALL BY NAME SELECT 'orders_inventory' AS relation, store_id, sku_id
    FROM refine_orders ANTI JOIN refine_inventory USING (store_id, sku_id)
)
GROUP BY ALL
