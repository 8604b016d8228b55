-- Every raw count, refined. recency is lower for a newer raw row.
SELECT inventory_id, store_id, sku_id,
    @ymd(date_text) AS snapshot_date,
    if(stock_text = 'wala', 0, @whole(stock_text)) AS quantity_on_hand,
    @whole(level_text) AS reorder_level,
    @moment(time_text) AS last_updated,
    arrived_at,
    row_number() OVER (
        ORDER BY ingest_date DESC, arrived_at DESC, inventory_id DESC, store_id DESC, sku_id DESC,
            date_text DESC, stock_text DESC, level_text DESC, time_text DESC
    ) AS recency
FROM (
    SELECT * RENAME (snapshot_date AS date_text, quantity_on_hand AS stock_text,
        reorder_level AS level_text, last_updated AS time_text)
    FROM raw_inventory
)
