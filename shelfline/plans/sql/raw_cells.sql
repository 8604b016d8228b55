-- One row for every value of every raw row.
SELECT feed, ingest_date, unnest(column_names) AS column_name, unnest(cells) AS cell
FROM raw_rows JOIN feed_columns USING (feed)
