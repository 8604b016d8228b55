SELECT sku_id, product_name, no_of_units, std_uom FROM typed_products
