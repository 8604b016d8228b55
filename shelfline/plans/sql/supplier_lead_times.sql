SELECT supplier_id, len(leads) AS order_count, leads[(50 * order_count + 99) // 100] AS p50_days,
    leads[(90 * order_count + 99) // 100] AS p90_days,
    leads[(99 * order_count + 99) // 100] AS p99_days
FROM (
    SELECT supplier_id, list_sort(list(lead_days)) AS leads
    FROM order_outcomes WHERE lead_days >= 0 GROUP BY supplier_id
)
