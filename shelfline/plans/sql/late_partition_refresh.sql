SELECT feed, ingest_date, coalesce(earlier.row_count, 0) AS rows_before,
    later.row_count AS rows_after,
    CASE WHEN rows_before = 0 THEN 'CREATED' WHEN rows_after > rows_before THEN 'EXTENDED'
        ELSE 'UNTOUCHED' END AS refresh_action
FROM @after_landing(refined_rows_by_date) later
LEFT JOIN refined_rows_by_date earlier USING (feed, ingest_date)
