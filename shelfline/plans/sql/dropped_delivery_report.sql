SELECT delivery_id, order_id, actual_delivery_date, carrier, delivery_status, ingest_date,
    CASE WHEN in_place AND shifted THEN 'DOUBLED' WHEN own_line > 200 THEN 'ALIGNED_ABOVE_200'
        WHEN shifted_line <= 200 THEN 'SHIFTED_UP_TO_200' ELSE 'NO_NUMBER' END AS reason
FROM numbered_deliveries
WHERE in_place::INTEGER + shifted::INTEGER <> 1
