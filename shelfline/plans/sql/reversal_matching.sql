SELECT DISTINCT ON (r.order_id) r.order_id AS reversal_id, -r.quantity_ordered AS reversed_quantity,
    o.order_id AS original_order_id, o.quantity_ordered AS original_quantity,
    (r.order_date - o.order_date)::INTEGER AS days_between
FROM order_fact r
LEFT JOIN order_fact o ON o.store_id = r.store_id AND o.sku_id = r.sku_id
    AND o.supplier_id = r.supplier_id
    AND o.quantity_ordered >= -r.quantity_ordered AND o.order_date <= r.order_date
WHERE r.quantity_ordered < 0
ORDER BY o.order_date DESC, o.order_id DESC
