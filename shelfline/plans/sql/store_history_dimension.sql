SELECT store_id, opened_date AS valid_from,
    lead(opened_date) OVER (PARTITION BY store_id ORDER BY opened_date) AS valid_to,
    precedence = 1 AS is_current, store_name, city, region, format, primary_supplier
FROM (SELECT DISTINCT ON (store_id, opened_date) * FROM typed_stores ORDER BY precedence)
WHERE store_id IS NOT NULL AND opened_date IS NOT NULL
