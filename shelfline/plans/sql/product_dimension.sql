SELECT sku_id, product_name, category, unit_cost, shelf_life_days,
    CASE std_uom WHEN 'g' THEN 'kg' WHEN 'ml' THEN 'L' ELSE std_uom END AS base_uom,
    unit_cost / nullif(no_of_units / if(std_uom IN ('g', 'ml'), 1000, 1), 0) AS cost_per_base_unit
FROM typed_products
WHERE recency = 1 AND sku_id IS NOT NULL
