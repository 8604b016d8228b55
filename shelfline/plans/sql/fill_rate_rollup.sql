SELECT CASE grouping(region, city, format)
        WHEN 7 THEN 'TOTAL' WHEN 3 THEN 'REGION' WHEN 1 THEN 'CITY' ELSE 'FORMAT'
    END AS rollup_level,
    region, city, format, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (upper(status) = 'DELIVERED') AS delivered_order_count,
    delivered_order_count / nullif(order_count, 0) AS fill_rate
FROM raw_orders LEFT JOIN refine_stores USING (store_id)
GROUP BY GROUPING SETS ((), (region), (region, city), (format))
HAVING count(*) > 0
