SELECT supplier_id, sku_id, count(*) AS order_count,
    sum(quantity_ordered * unit_cost) AS charged_value,
    sum(quantity_ordered * catalogue_cost) AS catalogue_value,
    charged_value / catalogue_value AS price_ratio
FROM (
    SELECT o.*, arg_min(p.unit_cost, p.recency) AS catalogue_cost
    FROM order_fact o
    JOIN typed_products p ON p.sku_id = o.sku_id AND p.unit_cost > 0
        AND p.ingest_date <= o.order_date
    WHERE o.unit_cost IS NOT NULL AND quantity_ordered > 0
    GROUP BY ALL
)
GROUP BY supplier_id, sku_id
