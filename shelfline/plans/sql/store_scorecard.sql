SELECT store_id, region, format,
    (SELECT fill_rate FROM store_fill_rate_ratio f WHERE f.store_id = s.store_id) AS fill_rate,
    (SELECT count(DISTINCT delivery_id) FILTER (on_time) / nullif(count(DISTINCT delivery_id), 0)
        FROM paired_deliveries d WHERE d.store_id = s.store_id AND on_time IS NOT NULL)
            AS on_time_rate,
    (SELECT count(*) FROM order_fact o WHERE o.store_id = s.store_id
        AND supplier_id = s.primary_supplier)
        / (SELECT nullif(count(*), 0) FROM order_fact o WHERE o.store_id = s.store_id)
        AS primary_supplier_share,
    coalesce(skus, 0) AS sku_count, coalesce(to_reorder, 0) AS reorder_sku_count,
    coalesce(at_risk, 0) AS high_risk_sku_count
FROM refine_stores s LEFT JOIN (
    SELECT store_id, count(*) AS skus, count(*) FILTER (reorder_flag = 'YES') AS to_reorder,
        count(*) FILTER (spoilage_risk LIKE 'HIGH RISK%') AS at_risk
    FROM store_sku_metrics_current GROUP BY store_id
) USING (store_id)
WHERE store_id IS NOT NULL
