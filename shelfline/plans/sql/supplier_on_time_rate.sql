SELECT supplier_id, count(DISTINCT delivery_id) AS delivery_count,
    count(DISTINCT delivery_id) FILTER (on_time) AS on_time_delivery_count,
    on_time_delivery_count / delivery_count AS on_time_rate
FROM paired_deliveries
WHERE on_time IS NOT NULL
GROUP BY supplier_id
