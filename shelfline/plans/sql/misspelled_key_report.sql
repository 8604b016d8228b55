SELECT o.relation, coalesce(order_id, store_id, sku_id) AS sent_key, min(id) AS suggested_key,
    row_count
FROM orphan_key_report o
JOIN (
    SELECT 'orders' AS parent, order_id AS id FROM refine_orders
    UNION SELECT 'stores', store_id FROM refine_stores
    UNION SELECT 'products', sku_id FROM refine_products
) ON parent = split_part(o.relation, '_', 2)
    AND upper(trim(id, ' ')) = upper(trim(coalesce(order_id, store_id, sku_id), ' '))
GROUP BY ALL
HAVING count(*) = 1
