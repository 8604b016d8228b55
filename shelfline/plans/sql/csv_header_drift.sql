SELECT file_path, feed,
    CASE WHEN stated = column_names THEN 'MATCH'
        WHEN list_sort(stated) = list_sort(column_names) THEN 'REORDERED'
        ELSE 'CHANGED' END AS verdict,
    list_filter(column_names, lambda name: NOT list_contains(stated, name)) AS missing_columns,
    list_filter(stated, lambda name, i:
        NOT list_contains(column_names, name) AND list_position(stated, name) = i) AS extra_columns
FROM stated_headers
