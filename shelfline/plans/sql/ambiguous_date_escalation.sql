SELECT store_id, order_id, column_name, raw_value, month_first_date, day_first_date,
    month_first_date = day_first_date AS same_date, count(*) AS row_count
FROM (
    SELECT *, @mdy(raw_value) AS month_first_date, @dmy(raw_value) AS day_first_date
    FROM (
        SELECT store_id, order_id, unnest(['order_date', 'expected_delivery_date']) AS column_name,
            unnest([order_date, expected_delivery_date]) AS raw_value
        FROM raw_orders
    )
)
WHERE month_first_date IS NOT NULL AND day_first_date IS NOT NULL
GROUP BY ALL
