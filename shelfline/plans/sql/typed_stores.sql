-- Every raw store row, typed. precedence is 1 for the row that stands for its store.
SELECT store_id, store_name, city, region, format, opened AS opened_date, primary_supplier,
    row_number() OVER (
        PARTITION BY store_id
        ORDER BY opened DESC, ingest_date DESC, arrived_at DESC, store_name DESC, city DESC,
            region DESC, format DESC, date_text DESC, primary_supplier DESC
    ) AS precedence
FROM (SELECT * RENAME (opened_date AS date_text), @ymd(opened_date) AS opened FROM raw_stores)
