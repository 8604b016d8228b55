SELECT w.store_id, w.week_start,
    count(DISTINCT order_id) FILTER (o.week_start = w.week_start) AS order_count,
    count(DISTINCT order_id) FILTER (o.week_start = w.week_start AND delivered)
        / order_count AS fill_rate,
    count(DISTINCT order_id) AS order_count_4w,
    count(DISTINCT order_id) FILTER (delivered) / order_count_4w AS fill_rate_4w
FROM (SELECT DISTINCT store_id, week_start FROM weekly_orders WHERE order_id IS NOT NULL) w
JOIN weekly_orders o ON o.store_id IS NOT DISTINCT FROM w.store_id
    AND o.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY w.store_id, w.week_start
