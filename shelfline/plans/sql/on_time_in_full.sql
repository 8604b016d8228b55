SELECT store_id, supplier_id, count(*) FILTER (NOT measured) AS unmeasured_count,
    count(*) FILTER (measured) AS order_count,
    try_cast(coalesce(sum(wanted) FILTER (measured), 0) AS BIGINT) AS ordered_units,
    try_cast(coalesce(sum(least(got, wanted)) FILTER (measured), 0) AS BIGINT) AS filled_units,
    count(*) FILTER (measured AND got >= wanted) AS in_full_count,
    count(*) FILTER (measured AND got_in_time >= wanted) AS on_time_in_full_count,
    filled_units / nullif(ordered_units, 0) AS unit_fill_rate
FROM (
    SELECT order_id, store_id, supplier_id, quantity_ordered AS wanted,
        count(delivery_id) = count(units) AS measured, coalesce(sum(units), 0) AS got,
        sum(units) FILTER (actual_delivery_date - order_date BETWEEN 0 AND 3) AS got_in_time
    FROM order_fact LEFT JOIN measured_deliveries USING (order_id)
    WHERE order_date IS NOT NULL AND quantity_ordered > 0
    GROUP BY ALL
)
GROUP BY store_id, supplier_id
