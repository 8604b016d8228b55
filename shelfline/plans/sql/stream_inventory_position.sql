SELECT store_id, sku_id, snapshot_date, quantity_on_hand, reorder_level,
    if(quantity_on_hand > reorder_level, 'NO', 'YES') AS reorder_flag
FROM inventory_fact
WHERE next_snapshot_date IS NULL
