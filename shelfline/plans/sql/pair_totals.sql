-- Demand, stock and level of each pair: over all row combinations, and with each count taken once.
SELECT 'combined' AS basis, store_id, sku_id, shelf_life_days,
    avg(if(quantity_ordered < 0, 0, quantity_ordered)::DOUBLE) AS demand,
    sum(quantity_on_hand) AS stock, sum(reorder_level) AS level
FROM refine_orders
JOIN (FROM refine_inventory WHERE quantity_on_hand IS NOT NULL) USING (store_id, sku_id)
JOIN (FROM refine_products WHERE shelf_life_days IS NOT NULL) USING (sku_id)
GROUP BY ALL
UNION ALL
SELECT 'once', store_id, sku_id, shelf_life_days, demand, sum(quantity_on_hand), sum(reorder_level)
FROM (
    SELECT store_id, sku_id, avg(if(quantity_ordered < 0, 0, quantity_ordered)::DOUBLE) AS demand
    FROM refine_orders GROUP BY ALL
)
JOIN (FROM refine_inventory WHERE quantity_on_hand IS NOT NULL) USING (store_id, sku_id)
JOIN (
    SELECT DISTINCT sku_id, shelf_life_days FROM refine_products WHERE shelf_life_days IS NOT NULL
) USING (sku_id)
GROUP BY ALL
