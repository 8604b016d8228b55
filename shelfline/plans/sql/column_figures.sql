SELECT feed, column_name, count(ingest_date) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, coalesce(sum(length(cell)), 0)::BIGINT AS total_length,
    count(DISTINCT ingest_date) AS folder_count, max(length(cell))::INTEGER AS max_length
FROM (SELECT feed, unnest(column_names) AS column_name FROM feed_columns)
LEFT JOIN raw_cells USING (feed, column_name)
GROUP BY feed, column_name
