SELECT feed, arrived_at::DATE - days_back::INTEGER AS window_start, count(*) AS row_count,
    count(*) FILTER (is_flawed) AS flawed_count, flawed_count / row_count AS flawed_share
FROM (
    SELECT *, unnest(range(7)) AS days_back FROM (
        SELECT 'orders' AS feed, arrived_at, order_date_refined IS NULL AS is_flawed
        FROM typed_orders
        UNION ALL SELECT 'deliveries', arrived_at, shifted OR NOT in_place FROM numbered_deliveries
        UNION ALL SELECT 'inventory', arrived_at, quantity_on_hand IS NULL FROM typed_inventory
    )
)
GROUP BY feed, window_start
