SELECT supplier_id, carrier, count(DISTINCT delivery_id) AS delivery_count,
    count(DISTINCT delivery_id) FILTER (delivery_status IS NULL) AS missing_count,
    count(DISTINCT delivery_id) FILTER (was_shifted) AS realigned_count,
    missing_count / delivery_count AS missing_share
FROM typed_deliveries LEFT JOIN raw_orders USING (order_id)
GROUP BY supplier_id, carrier
HAVING missing_count > 0
