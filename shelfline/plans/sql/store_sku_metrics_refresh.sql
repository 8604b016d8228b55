SELECT fresh.*, earlier.reorder_flag AS previous_reorder_flag,
    earlier.spoilage_risk AS previous_spoilage_risk
FROM @after_landing(store_sku_metrics) fresh
LEFT JOIN store_sku_metrics earlier USING (store_id, sku_id, shelf_life_days)
WHERE fresh.sku_id IN (SELECT v[1] FROM landed_rows WHERE feed = 'products')
    OR EXISTS (
        SELECT 1 FROM landed_rows
        WHERE feed IN ('orders', 'inventory') AND v[2] = fresh.store_id AND v[3] = fresh.sku_id
    )
