SELECT id AS delivery_id, cells[2] AS order_id, @ymd(date_text) AS actual_delivery_date,
    cells[4] AS carrier, cells[5] AS delivery_status, was_shifted
FROM (
    SELECT DISTINCT ON (id) coalesce(regexp_matches(order_id, 'DEL-[0-9]'), false) AS was_shifted,
        [delivery_id, order_id, actual_delivery_date, carrier,
            delivery_status][1 + was_shifted::INTEGER:] AS cells,
        cells[1] AS id, cells[3] AS date_text
    FROM raw_deliveries
    ORDER BY ingest_date DESC, arrived_at DESC, delivery_id DESC, order_id DESC,
        actual_delivery_date DESC, carrier DESC, delivery_status DESC
)
WHERE id IS NOT NULL
