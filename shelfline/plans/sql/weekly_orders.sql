SELECT store_id, order_id, date_trunc('week', order_date_refined)::DATE AS week_start,
    upper(status) = 'DELIVERED' AS delivered,
    arrived_at <= week_start + INTERVAL 170 HOURS AS in_first_report
FROM typed_orders
WHERE order_date_refined IS NOT NULL
