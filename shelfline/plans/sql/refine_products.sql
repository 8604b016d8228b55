SELECT sku_id, product_name, category, unit_cost, shelf_life_days, uom FROM typed_products
