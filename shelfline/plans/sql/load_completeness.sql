SELECT feed, ingest_date, count(arrived_at) AS row_count,
    count(*) FILTER (arrived_at > due_at) AS late_row_count,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    CASE WHEN count(due_at) = 0 THEN 'UNEXPECTED' WHEN row_count = 0 THEN 'MISSING'
        WHEN late_row_count = row_count THEN 'LATE' WHEN late_row_count > 0 THEN 'TOPPED_UP'
        ELSE 'ON_TIME' END AS load_state
FROM raw_rows FULL JOIN load_schedule USING (feed, ingest_date)
GROUP BY feed, ingest_date
