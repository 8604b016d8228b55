SELECT file_path, line_no,
    CASE WHEN ingest_date IS NULL OR column_names IS NULL THEN 'BAD_PATH'
        WHEN line_no = 1 THEN NULL
        WHEN line_text = '' THEN 'EMPTY'
        WHEN fields IS NULL THEN 'BAD_QUOTING'
        WHEN regexp_replace(line_text, '^\x{FEFF}', '') = regexp_replace(header, '^\x{FEFF}', '')
            THEN 'REPEATED_HEADER'
        WHEN len(fields) > len(column_names) THEN 'TOO_MANY_FIELDS'
        WHEN len(fields) < len(column_names) THEN 'TOO_FEW_FIELDS'
    END AS reason,
    if(reason LIKE 'TOO%', len(fields), NULL)::INTEGER AS field_count, line_text
FROM cut_lines
LEFT JOIN (SELECT file_path, line_text AS header FROM landing_lines WHERE line_no = 1)
    USING (file_path)
WHERE reason IS NOT NULL
