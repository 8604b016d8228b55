-- Each current order with the figures of its deliveries.
SELECT o.*, count(delivery_id) AS delivery_count, count(delivery_status) AS reported_count,
    count(*) FILTER (upper(delivery_status) = 'ON TIME') AS on_time_count,
    min(actual_delivery_date) AS first_delivery_date,
    max(actual_delivery_date) AS last_delivery_date,
    min(actual_delivery_date - order_date)::INTEGER AS lead_days
FROM order_fact o LEFT JOIN delivery_fact USING (order_id)
GROUP BY ALL
