SELECT store_id, count(*) AS order_count,
    count(*) FILTER (upper(status) = 'DELIVERED') AS delivered_order_count,
    delivered_order_count / order_count AS fill_rate
FROM order_fact
GROUP BY store_id
