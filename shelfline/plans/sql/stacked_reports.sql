SELECT view_name, store_id, sku_id, supplier_id, status, shelf_life_days, total_count,
    success_count, days_of_inventory, reorder_flag, remaining_shelf_life, spoilage_risk
FROM (
    SELECT 'store_fill_rate' AS view_name, store_id, status, order_count AS total_count,
        delivered_order_count AS success_count
    FROM store_fill_rate
    UNION ALL BY NAME
    SELECT 'supplier_reliability_score' AS view_name, supplier_id, delivery_status AS status,
        delivery_count AS total_count, on_time_delivery_count AS success_count
    FROM supplier_reliability_score
    UNION ALL BY NAME
    SELECT 'store_sku_metrics' AS view_name, * FROM store_sku_metrics
)
