SELECT feed, key_column, raw.row_count AS raw_row_count, count(stored.feed) AS row_count,
    count(DISTINCT id) AS distinct_row_count, count(stored.feed) = count(DISTINCT id) AS is_unique
FROM raw_key_check raw LEFT JOIN (
    SELECT 'orders' AS feed, order_id AS id FROM refine_orders
    UNION ALL SELECT 'deliveries', delivery_id FROM refine_deliveries
    UNION ALL SELECT 'inventory', inventory_id FROM refine_inventory
    UNION ALL SELECT 'products', sku_id FROM refine_products
    UNION ALL SELECT 'stores', store_id FROM refine_stores
) stored USING (feed)
GROUP BY feed, key_column, raw_row_count
