-- The text columns of each feed, in file order.
SELECT * FROM (VALUES
    ('orders', ['order_id', 'store_id', 'sku_id', 'supplier_id', 'quantity_ordered', 'unit_cost',
        'order_date', 'expected_delivery_date', 'status']),
    ('deliveries', ['delivery_id', 'order_id', 'actual_delivery_date', 'carrier',
        'delivery_status']),
    ('inventory', ['inventory_id', 'store_id', 'sku_id', 'snapshot_date', 'quantity_on_hand',
        'reorder_level', 'last_updated']),
    ('products', ['sku_id', 'product_name', 'category', 'unit_cost', 'shelf_life_days', 'uom']),
    ('stores', ['store_id', 'store_name', 'city', 'region', 'format', 'opened_date',
        'primary_supplier'])
) AS feeds (feed, column_names)
