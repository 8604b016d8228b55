-- The names in the first line of each loaded file: by position, and without the empty ones.
SELECT *, list_filter(by_position, lambda name: name <> '') AS stated
FROM (
    SELECT file_path, feed, column_names, list_transform(
        coalesce(max(fields) FILTER (line_no = 1), []), lambda name: lower(trim(name, ' '))
    ) AS by_position
    FROM cut_lines WHERE ingest_date IS NOT NULL AND column_names IS NOT NULL
    GROUP BY file_path, feed, column_names
)
