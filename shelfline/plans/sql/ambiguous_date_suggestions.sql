SELECT store_id, order_id, column_name, raw_value, first_ingest_date,
    CASE WHEN @mdy(raw_value) = @dmy(raw_value) THEN @mdy(raw_value)
        WHEN @mdy(raw_value) BETWEEN earliest AND earliest + 26 THEN @mdy(raw_value)
        WHEN @dmy(raw_value) BETWEEN earliest AND earliest + 26 THEN @dmy(raw_value)
    END AS suggested_date
FROM (
    SELECT store_id, order_id, column_name, raw_value, min(ingest_date) AS first_ingest_date,
        min(ingest_date) - if(column_name = 'order_date', 26, 16) AS earliest
    FROM (
        SELECT store_id, order_id, unnest(['order_date', 'expected_delivery_date']) AS column_name,
            unnest([order_date, expected_delivery_date]) AS raw_value, ingest_date
        FROM raw_orders
    )
    GROUP BY store_id, order_id, column_name, raw_value
)
WHERE @mdy(raw_value) IS NOT NULL AND @dmy(raw_value) IS NOT NULL
