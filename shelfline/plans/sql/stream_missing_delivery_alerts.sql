SELECT * FROM (
    SELECT order_id, min(arrived_at) AS reported_at, reported_at + INTERVAL 72 HOURS AS deadline
    FROM raw_orders WHERE upper(status) = 'DELIVERED' AND order_id IS NOT NULL GROUP BY order_id
) o
WHERE deadline < (SELECT max(arrived_at) FROM raw_orders)
    AND deadline < (SELECT max(arrived_at) FROM raw_deliveries)
    AND NOT EXISTS (FROM typed_deliveries d WHERE d.order_id = o.order_id
        AND d.arrived_at <= o.deadline)
