SELECT 'store_fill_rate' AS view_name, count(*) AS row_count,
    count(DISTINCT store_id) AS subject_count,
    ['store_id', 'status', 'order_count', 'delivered_order_count'] AS column_names
FROM store_fill_rate
UNION ALL
SELECT 'supplier_reliability_score', count(*), count(DISTINCT supplier_id),
    ['supplier_id', 'delivery_status', 'delivery_count', 'on_time_delivery_count']
FROM supplier_reliability_score
UNION ALL
SELECT 'store_sku_metrics', count(*), count(DISTINCT store_id),
    ['store_id', 'sku_id', 'shelf_life_days', 'days_of_inventory', 'reorder_flag',
        'remaining_shelf_life', 'spoilage_risk']
FROM store_sku_metrics
