-- Each raw row is read from its first column if in place, and from its second if shifted.
SELECT cells[1] AS delivery_id, cells[2] AS order_id, cells[3] AS date_text,
    @ymd(date_text) AS actual_delivery_date, cells[4] AS carrier, cells[5] AS delivery_status,
    first_cell = 2 AS was_shifted, ingest_date, arrived_at
FROM (
    SELECT [delivery_id, order_id, actual_delivery_date, carrier, delivery_status][first_cell:]
        AS cells,
        first_cell, ingest_date, arrived_at
    FROM (SELECT *, unnest([1, 2]) AS first_cell FROM numbered_deliveries)
    WHERE [in_place, shifted][first_cell]
)
