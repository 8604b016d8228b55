SELECT region, category, count(*) AS pair_count, count(*) FILTER (at_risk) AS risk_pair_count,
    coalesce(sum(quantity_on_hand) FILTER (at_risk), 0)::BIGINT AS units_at_risk,
    coalesce(sum(quantity_on_hand * unit_cost), 0) AS stock_value,
    coalesce(sum(quantity_on_hand * unit_cost) FILTER (at_risk), 0) AS value_at_risk
FROM (SELECT *, spoilage_risk LIKE 'HIGH RISK%' AS at_risk FROM store_sku_metrics_current)
LEFT JOIN refine_stores USING (store_id)
JOIN product_dimension USING (sku_id)
WHERE quantity_on_hand > 0
GROUP BY region, category
