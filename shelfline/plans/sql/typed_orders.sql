-- Every raw order row, refined. recency is 1 for the newest row of an order.
SELECT r.order_id, r.store_id, r.sku_id, r.supplier_id,
    @whole(quantity_text) AS quantity_ordered,
    @decimal(cost_text) AS unit_cost,
    r.order_date AS order_date_raw,
    placed.reading AS order_date_refined,
    if(placed.is_ambiguous, 'YES', 'NO') AS is_ambiguous_order_date,
    r.expected_delivery_date AS expected_delivery_date_raw,
    expected.reading AS expected_delivery_date_refined,
    if(expected.is_ambiguous, 'YES', 'NO') AS is_ambiguous_expected_delivery_date,
    r.status, r.ingest_date, r.arrived_at,
    row_number() OVER (
        PARTITION BY r.order_id
        ORDER BY r.ingest_date DESC, r.arrived_at DESC, r.store_id DESC, r.sku_id DESC,
            r.supplier_id DESC, quantity_text DESC, cost_text DESC, r.order_date DESC,
            r.expected_delivery_date DESC, r.status DESC
    ) AS recency,
    quantity_text, cost_text
FROM (SELECT * RENAME (quantity_ordered AS quantity_text, unit_cost AS cost_text) FROM raw_orders) r
LEFT JOIN order_date_readings placed ON placed.written = r.order_date
LEFT JOIN order_date_readings expected ON expected.written = r.expected_delivery_date
