SELECT supplier_id, backlog_date, count(*) AS open_count,
    sum(quantity_ordered)::BIGINT AS open_quantity,
    count(*) FILTER (expected_delivery_date < backlog_date) AS overdue_count
FROM (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM raw_orders
)
JOIN order_outcomes ON order_date <= backlog_date
    AND backlog_date < coalesce(first_delivery_date, 'infinity')
WHERE quantity_ordered > 0 AND upper(status) IS DISTINCT FROM 'CANCELLED'
GROUP BY ALL
