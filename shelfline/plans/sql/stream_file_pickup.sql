SELECT file_path, feed, ingest_date, count(*) AS row_count,
    sum(len(v) - list_count(v))::BIGINT AS null_field_count
FROM landed_rows
GROUP BY ALL
