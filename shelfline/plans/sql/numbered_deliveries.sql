-- Raw deliveries with the line numbers found in their first two columns.
SELECT *, @line_number(delivery_id) AS own_line, @line_number(order_id) AS shifted_line,
    coalesce(own_line <= 200, false) AS in_place, coalesce(shifted_line > 200, false) AS shifted
FROM raw_deliveries
