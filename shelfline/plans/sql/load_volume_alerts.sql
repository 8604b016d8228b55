SELECT *, coalesce(row_count < usual_count / 2, false) AS is_incomplete
FROM (
    SELECT feed, ingest_date, row_count,
        if(count(*) OVER recent = 14, median(row_count) OVER recent, NULL) AS usual_count
    FROM load_schedule JOIN load_completeness USING (feed, ingest_date)
    WHERE feed IN ('orders', 'deliveries', 'inventory')
    WINDOW recent AS (
        PARTITION BY feed ORDER BY ingest_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
