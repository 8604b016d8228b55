SELECT delivery_id, order_id, actual_delivery_date, carrier, delivery_status FROM typed_deliveries
