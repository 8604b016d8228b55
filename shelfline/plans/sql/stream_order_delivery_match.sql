SELECT delivery_id, order_id, supplier_id, bool_or(upper(delivery_status) = 'ON TIME') AS on_time,
    min(greatest(o.arrived_at, d.arrived_at)) AS matched_at
FROM typed_deliveries d JOIN raw_orders o USING (order_id)
WHERE delivery_status IS NOT NULL
    AND d.arrived_at BETWEEN o.arrived_at - INTERVAL 14 DAYS AND o.arrived_at + INTERVAL 14 DAYS
GROUP BY ALL
