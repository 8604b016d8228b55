-- Empty counts belong to the same episode if the same count ends them.
SELECT store_id, sku_id, min(snapshot_date) AS start_date, max(snapshot_date) AS last_empty_date,
    count(*) AS empty_count, restocked_date, (restocked_date - start_date)::INTEGER AS days_out
FROM (
    SELECT *, (
        SELECT min(later.snapshot_date) FROM inventory_fact later
        WHERE later.store_id = c.store_id AND later.sku_id = c.sku_id
            AND later.snapshot_date > c.snapshot_date AND later.quantity_on_hand > 0
    ) AS restocked_date
    FROM inventory_fact c WHERE quantity_on_hand <= 0
)
GROUP BY store_id, sku_id, restocked_date
