SELECT supplier_id, count(DISTINCT delivery_id) AS delivery_count,
    count(DISTINCT delivery_id) FILTER (lead_days BETWEEN 0 AND 3) AS on_time_delivery_count,
    count(DISTINCT delivery_id) FILTER (lead_days < 0) AS before_order_count,
    on_time_delivery_count / delivery_count AS on_time_rate
FROM (SELECT *, actual_delivery_date - order_date_refined AS lead_days FROM paired_deliveries)
WHERE lead_days IS NOT NULL
GROUP BY supplier_id
