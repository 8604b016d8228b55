SELECT feed, ingest_date, file_path, list_resize(fields, len(column_names)) AS v, arrived_at
FROM cut_lines
WHERE ingest_date IS NOT NULL AND column_names IS NOT NULL
    AND line_no <> 1 AND line_text <> '' AND fields IS NOT NULL
