SELECT grouping(region, category, order_month)::INTEGER AS rolled_up, region, category, order_month,
    count(*) AS order_count, sum(quantity_ordered)::BIGINT AS total_quantity,
    sum(quantity_ordered * o.unit_cost) AS spend
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM order_fact) o
LEFT JOIN refine_stores USING (store_id)
LEFT JOIN product_dimension USING (sku_id)
WHERE upper(status) = 'DELIVERED' AND o.unit_cost IS NOT NULL AND quantity_ordered >= 0
GROUP BY CUBE (region, category, order_month)
HAVING count(*) > 0
