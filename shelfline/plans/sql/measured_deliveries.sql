-- Each current delivery with the units of its last usable receipt, if it has one.
SELECT * FROM delivery_fact
LEFT JOIN (
    SELECT DISTINCT ON (delivery_id) delivery_id, quantity_received AS units
    FROM delivery_receipts WHERE quantity_received >= 0 ORDER BY receipt_id DESC
) USING (delivery_id)
