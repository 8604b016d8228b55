SELECT feed, column_name, cell AS raw_value, count(*) AS row_count,
    min(ingest_date) AS first_ingest_date
FROM (
    SELECT feed, ingest_date, column_name, cell FROM raw_cells WHERE feed <> 'deliveries'
    UNION ALL SELECT 'deliveries', ingest_date, 'actual_delivery_date', date_text
    FROM typed_deliveries
)
WHERE cell IS NOT NULL AND CASE
    WHEN column_name IN ('quantity_ordered', 'reorder_level', 'shelf_life_days')
        THEN @whole(cell) IS NULL
    WHEN column_name IN ('actual_delivery_date', 'snapshot_date', 'opened_date')
        THEN @ymd(cell) IS NULL
    WHEN column_name = 'quantity_on_hand' THEN cell NOT IN ('wala', 'null', 'N/A')
        AND @whole(cell) IS NULL
    WHEN column_name = 'last_updated' THEN @moment(cell) IS NULL
    WHEN column_name = 'unit_cost' THEN if(feed = 'orders', @decimal(cell), @money(cell)) IS NULL
END
GROUP BY ALL
