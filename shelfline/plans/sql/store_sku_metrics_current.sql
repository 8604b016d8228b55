SELECT store_id, sku_id, shelf_life_days, quantity_on_hand, demand,
    if(demand > 0, quantity_on_hand / demand, NULL) AS days_of_inventory,
    coalesce(latest.reorder_flag, 'YES') AS reorder_flag,
    shelf_life_days - days_of_inventory AS remaining_shelf_life,
    CASE WHEN quantity_on_hand IS NULL THEN 'INVALID DATA'
        WHEN days_of_inventory IS NULL THEN 'HIGH RISK (NO DEMAND)'
        ELSE if(days_of_inventory < shelf_life_days, 'LOW RISK', 'HIGH RISK') END AS spoilage_risk
FROM (
    SELECT store_id, sku_id, avg(quantity_ordered::DOUBLE) FILTER (quantity_ordered >= 0) AS demand
    FROM order_fact WHERE store_id IS NOT NULL GROUP BY ALL
)
FULL JOIN stream_inventory_position latest USING (store_id, sku_id)
JOIN product_dimension USING (sku_id)
WHERE shelf_life_days IS NOT NULL
