SELECT store_id, sku_id, alerted_at, snapshot_date, quantity_on_hand, reorder_level
FROM (
    SELECT DISTINCT ON (store_id, sku_id, alerted_at) *,
        coalesce(quantity_on_hand <= reorder_level, true) AS is_low
    FROM (SELECT DISTINCT store_id, sku_id, arrived_at AS alerted_at FROM usable_counts)
    JOIN usable_counts USING (store_id, sku_id)
    WHERE arrived_at <= alerted_at
    ORDER BY precedence
)
QUALIFY is_low
    AND NOT lag(is_low, 1, false) OVER (PARTITION BY store_id, sku_id ORDER BY alerted_at)
