SELECT store_id, sku_id, daily_use,
    (last_count_date - first_count_date) / nullif(times_counted - 1, 0) + mean_lead_days
        AS days_to_bridge,
    daily_use * days_to_bridge AS needed_level, reorder_level,
    CASE WHEN reorder_level IS NULL THEN 'NOT_SET'
        WHEN reorder_level < needed_level THEN 'TOO_LOW'
        WHEN use_state <> 'MEASURED' THEN use_state
        WHEN reorder_level <= 2 * needed_level THEN 'FITS'
        WHEN mean_lead_days IS NOT NULL THEN 'TOO_HIGH' ELSE 'NO_LEAD_TIME' END AS verdict
FROM stock_consumption
