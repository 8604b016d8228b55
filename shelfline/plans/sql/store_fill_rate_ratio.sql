SELECT store_id, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (upper(status) = 'DELIVERED') AS delivered_order_count,
    delivered_order_count / nullif(order_count, 0) AS fill_rate
FROM raw_orders
GROUP BY store_id
