SELECT feed, column_names[1] AS key_column, count(cells) AS row_count,
    count(DISTINCT cells[1]) AS distinct_row_count, row_count - count(cells[1]) AS null_key_count,
    row_count = distinct_row_count AS is_unique
FROM feed_columns LEFT JOIN raw_rows USING (feed)
GROUP BY feed, key_column
