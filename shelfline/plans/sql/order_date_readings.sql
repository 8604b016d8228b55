-- A text has a date if exactly one of the four forms can read it.
SELECT written, if(len(readings) = 1, readings[1], NULL) AS reading,
    len(readings) > 1 AS is_ambiguous
FROM (
    SELECT written, list_filter(
        [@ymd(written), @mdy(written), @dmy(written), @named_month(written)],
        lambda day: day IS NOT NULL
    ) AS readings
    FROM (SELECT order_date AS written FROM raw_orders
        UNION SELECT expected_delivery_date FROM raw_orders)
)
