SELECT feed, key_value, row_count, len(versions) AS version_count,
    list_filter(column_names, lambda name, i: len(
        list_filter(versions, lambda version: version[i] IS DISTINCT FROM versions[1][i])
    ) > 0) AS differing_columns,
    first_ingest_date, last_ingest_date
FROM (
    SELECT feed, cells[1] AS key_value, count(*) AS row_count, list(DISTINCT cells) AS versions,
        min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
    FROM raw_rows WHERE cells[1] IS NOT NULL GROUP BY ALL HAVING count(*) > 1
) JOIN feed_columns USING (feed)
