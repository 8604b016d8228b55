SELECT check_name, ingest_date, count(*) AS row_count, count(*) FILTER (flagged) AS flagged_count
FROM (
    SELECT ingest_date,
        unnest(['order_date_missing', 'order_date_ambiguous', 'order_date_unreadable',
            'quantity_negative']) AS check_name,
        unnest([order_date_raw IS NULL, is_ambiguous_order_date = 'YES',
            order_date_raw IS NOT NULL AND is_ambiguous_order_date = 'NO'
                AND order_date_refined IS NULL,
            quantity_ordered < 0]) AS flagged
    FROM typed_orders
    UNION ALL SELECT ingest_date,
        unnest(['delivery_realigned', 'delivery_dropped', 'delivery_status_missing']),
        unnest([shifted, NOT shifted AND NOT in_place,
            shifted OR in_place AND delivery_status IS NULL])
    FROM numbered_deliveries
    UNION ALL SELECT ingest_date, unnest(['stock_wala', 'stock_unknown']),
        unnest([quantity_on_hand = 'wala', coalesce(quantity_on_hand, 'null') IN ('null', 'N/A')])
    FROM raw_inventory
    UNION ALL SELECT ingest_date, unnest(['cost_decorated', 'shelf_life_missing']),
        unnest([NOT regexp_full_match(unit_cost, '[0-9.]*'), shelf_life_days IS NULL])
    FROM raw_products
)
GROUP BY ALL
