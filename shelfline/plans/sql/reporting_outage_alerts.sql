SELECT ingest_date, absent_feeds,
    list_where(['store_fill_rate', 'store_sku_metrics', 'supplier_reliability_score'], [
        list_has_any(absent_feeds, ['orders']),
        list_has_any(absent_feeds, ['orders', 'inventory', 'products']),
        list_has_any(absent_feeds, ['orders', 'deliveries'])
    ]) AS stale_views,
    CASE len(absent_feeds) WHEN scheduled THEN 'CRITICAL' WHEN 0 THEN 'OK'
        ELSE 'WARNING' END AS severity
FROM (
    SELECT ingest_date, count(*) AS scheduled,
        coalesce(list(feed ORDER BY feed) FILTER ((first_arrival <= due_at) IS NOT TRUE), [])
            AS absent_feeds
    FROM load_schedule JOIN load_completeness USING (feed, ingest_date)
    GROUP BY ingest_date
)
