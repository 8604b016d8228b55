SELECT sku_id, stock_date, count(*) AS store_count, sum(quantity_on_hand)::BIGINT AS total_on_hand,
    count(*) FILTER (quantity_on_hand <= 0) AS empty_store_count
FROM (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
        AS stock_date
    FROM raw_inventory
)
JOIN inventory_fact ON snapshot_date <= stock_date
    AND stock_date < coalesce(next_snapshot_date, 'infinity')
GROUP BY ALL
