-- The complete counts. Of two counts of a pair, the one with the lower precedence is trusted.
SELECT *, row_number() OVER (ORDER BY snapshot_date DESC, last_updated DESC, recency) AS precedence
FROM typed_inventory
WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
    AND snapshot_date IS NOT NULL AND quantity_on_hand IS NOT NULL
