WITH arrivals AS (
    SELECT store_id, sku_id, actual_delivery_date AS received_on,
        row_number() OVER (PARTITION BY order_id ORDER BY actual_delivery_date) = 1 AS is_first,
        count(units) OVER (PARTITION BY order_id) = 0 AS unmeasured,
        upper(status) = 'PARTIAL' AS is_partial,
        if(unmeasured AND is_first AND NOT is_partial, quantity_ordered, units) AS brought,
        actual_delivery_date - order_date AS lead_days
    FROM order_fact JOIN measured_deliveries USING (order_id)
    WHERE upper(status) IN ('DELIVERED', 'PARTIAL') AND quantity_ordered > 0
        AND actual_delivery_date IS NOT NULL
), counted AS (
    SELECT store_id, sku_id, min(snapshot_date) AS first_count_date,
        max(snapshot_date) AS last_count_date, count(*) AS times_counted,
        first(quantity_on_hand ORDER BY snapshot_date) AS opening_stock,
        last(quantity_on_hand ORDER BY snapshot_date) AS closing_stock,
        last(reorder_level ORDER BY snapshot_date) AS reorder_level
    FROM inventory_fact GROUP BY ALL
), balanced AS (
    SELECT counted.*,
        try_cast(coalesce(
            sum(brought) FILTER (received_on BETWEEN first_count_date + 1 AND last_count_date), 0
        ) AS BIGINT) AS received,
        count(*) FILTER (
            is_first AND unmeasured AND is_partial
            AND received_on BETWEEN first_count_date + 1 AND last_count_date
        ) AS unmeasured_partials,
        avg(lead_days::DOUBLE) FILTER (is_first AND lead_days >= 0) AS mean_lead_days
    FROM counted LEFT JOIN arrivals USING (store_id, sku_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (used),
    CASE WHEN times_counted = 1 THEN 'COUNTED_ONCE' WHEN used < 0 THEN 'UNEXPLAINED_GAIN'
        WHEN unmeasured_partials > 0 THEN 'LOWER_BOUND' WHEN used = 0 THEN 'NO_USE'
        ELSE 'MEASURED' END AS use_state,
    if(used >= 0 AND times_counted > 1, used / (last_count_date - first_count_date), NULL)
        AS daily_use,
    greatest(closing_stock, 0) / nullif(daily_use, 0) AS days_of_cover
FROM (SELECT *, opening_stock::HUGEINT + received - closing_stock AS used FROM balanced)
