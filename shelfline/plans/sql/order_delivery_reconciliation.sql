SELECT order_id, issue, store_id, supplier_id, delivery_count
FROM (
    SELECT *,
        unnest(['NO_DELIVERY', 'NOT_CLOSED', 'CANCELLED_BUT_DELIVERED', 'DELIVERED_BEFORE_ORDER'])
            AS issue,
        unnest([upper(status) = 'DELIVERED' AND delivery_count = 0,
            upper(status) IN ('PENDING', 'IN TRANSIT') AND delivery_count > 0,
            upper(status) = 'CANCELLED' AND delivery_count > 0,
            first_delivery_date < order_date]) AS applies
    FROM order_outcomes
)
WHERE applies AND (quantity_ordered < 0) IS NOT TRUE
