SELECT *, rank() OVER (PARTITION BY delivery_month ORDER BY on_time_rate DESC)::INTEGER
    AS month_rank
FROM (
    SELECT supplier_id, date_trunc('month', actual_delivery_date)::DATE AS delivery_month,
        count(DISTINCT delivery_id) AS delivery_count,
        count(DISTINCT delivery_id) FILTER (on_time) / delivery_count AS on_time_rate
    FROM paired_deliveries
    WHERE on_time IS NOT NULL AND supplier_id IS NOT NULL AND actual_delivery_date IS NOT NULL
    GROUP BY supplier_id, delivery_month
    HAVING delivery_count >= 10
)
