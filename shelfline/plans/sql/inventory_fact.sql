SELECT store_id, sku_id, snapshot_date, quantity_on_hand, reorder_level, last_updated,
    lead(snapshot_date) OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date)
        AS next_snapshot_date
FROM (
    SELECT DISTINCT ON (store_id, sku_id, snapshot_date) * FROM usable_counts ORDER BY precedence
)
