SELECT basis, store_id, sku_id, shelf_life_days,
    if(demand > 0, stock / demand, NULL) AS days_of_inventory,
    if(stock > level, 'NO', 'YES') AS reorder_flag,
    shelf_life_days - days_of_inventory AS remaining_shelf_life,
    if(days_of_inventory IS NULL, 'HIGH RISK (NO DEMAND)',
        if(days_of_inventory < shelf_life_days, 'LOW RISK', 'HIGH RISK')) AS spoilage_risk
FROM pair_totals
