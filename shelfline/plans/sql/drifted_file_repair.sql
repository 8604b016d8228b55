SELECT file_path, line_no, feed,
    list_filter(column_names, lambda name, i: field_values[i] IS DISTINCT FROM fields[i])
        AS misread_columns,
    field_values
FROM (
    SELECT l.*, list_transform(l.column_names, lambda name, i: CASE
        WHEN list_contains(stated, name) THEN fields[list_position(by_position, name)]
        WHEN NOT coalesce(list_contains(l.column_names, by_position[i]), false) THEN fields[i]
    END) AS field_values
    FROM cut_lines l JOIN stated_headers USING (file_path)
    WHERE line_no <> 1 AND line_text <> '' AND fields IS NOT NULL
)
WHERE len(misread_columns) > 0
