SELECT m.*,
    CASE WHEN t.store_id IS NULL THEN 'INSERTED'
        WHEN (m.quantity_on_hand, m.reorder_level, m.last_updated)
            IS DISTINCT FROM (t.quantity_on_hand, t.reorder_level, t.last_updated) THEN 'UPDATED'
        WHEN m IS DISTINCT FROM t THEN 'RELINKED' ELSE 'UNCHANGED' END AS merge_action
FROM @after_landing(inventory_fact) m
LEFT JOIN inventory_fact t
    ON m.store_id = t.store_id AND m.sku_id = t.sku_id AND m.snapshot_date = t.snapshot_date
