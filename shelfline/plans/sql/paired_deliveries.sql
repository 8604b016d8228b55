-- Every refined delivery row with every refined row of its order.
SELECT *, upper(delivery_status) = 'ON TIME' AS on_time
FROM refine_deliveries JOIN refine_orders USING (order_id)
