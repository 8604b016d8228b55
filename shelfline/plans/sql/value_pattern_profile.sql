SELECT feed, column_name,
    regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
    count(*) AS row_count, min(cell) AS example_value, min(ingest_date) AS first_ingest_date
FROM raw_cells
WHERE column_name LIKE '%date' OR column_name LIKE 'quantity%'
    OR column_name IN ('unit_cost', 'reorder_level', 'last_updated', 'shelf_life_days')
GROUP BY ALL
