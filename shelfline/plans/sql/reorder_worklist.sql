SELECT store_id, sku_id, snapshot_date, quantity_on_hand, reorder_level,
    reorder_level - quantity_on_hand AS shortfall,
    (SELECT coalesce(sum(quantity_ordered), 0)::BIGINT FROM order_fact o
        WHERE o.store_id = p.store_id AND o.sku_id = p.sku_id AND quantity_ordered > 0
            AND upper(status) IN ('PENDING', 'IN TRANSIT')) AS open_quantity,
    primary_supplier
FROM stream_inventory_position p LEFT JOIN refine_stores USING (store_id)
WHERE reorder_flag = 'YES'
