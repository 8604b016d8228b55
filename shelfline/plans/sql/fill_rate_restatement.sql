SELECT store_id, week_start,
    count(DISTINCT order_id) FILTER (in_first_report) AS first_order_count,
    count(DISTINCT order_id) FILTER (in_first_report AND delivered)
        / nullif(first_order_count, 0) AS first_fill_rate,
    count(DISTINCT order_id) AS final_order_count,
    count(DISTINCT order_id) FILTER (delivered) / nullif(final_order_count, 0) AS final_fill_rate
FROM weekly_orders
GROUP BY store_id, week_start
