SELECT order_id, o.store_id, o.sku_id, order_date, snapshot_date, quantity_on_hand, reorder_level,
    if(snapshot_date IS NULL, NULL, if(quantity_on_hand > reorder_level, 'NO', 'YES'))
        AS reorder_flag
FROM order_fact o
LEFT JOIN inventory_fact c ON c.store_id = o.store_id AND c.sku_id = o.sku_id
    AND snapshot_date <= order_date AND order_date < coalesce(next_snapshot_date, 'infinity')
WHERE order_date IS NOT NULL AND quantity_ordered > 0
