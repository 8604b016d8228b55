SELECT feed, column_name, row_count, null_count, distinct_count, cell AS top_value,
    coalesce(occurrences, 0) AS top_count, max_length, distinct_count <= 1 AS is_redundant
FROM column_figures LEFT JOIN (
    SELECT DISTINCT ON (feed, column_name) feed, column_name, cell, count(*) AS occurrences
    FROM raw_cells WHERE cell IS NOT NULL
    GROUP BY ALL ORDER BY occurrences DESC, cell
) USING (feed, column_name)
