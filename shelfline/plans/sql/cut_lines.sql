-- Every landed line with its feed, its date and its fields. fields is null if badly quoted.
SELECT *, if(
    regexp_full_match(terminated, '(("([^"]|"")*"|[^",]*),)+'),
    list_transform(
        regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ),
    NULL
) AS fields
FROM (
    SELECT *, split_part(file_path, '/', 1) AS feed,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS terminated,
        replace(regexp_extract(file_path, '^[a-z]+/(\d{4}/\d\d/\d\d)/[^/]+\.csv$', 1), '/', '-')
            AS folder,
        @ymd(folder) AS ingest_date
    FROM landing_lines
) LEFT JOIN feed_columns USING (feed)
