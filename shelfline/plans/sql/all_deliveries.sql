SELECT * FROM raw_deliveries
UNION ALL SELECT v[1], v[2], v[3], v[4], v[5], ingest_date, arrived_at
FROM landed_rows WHERE feed = 'deliveries'
