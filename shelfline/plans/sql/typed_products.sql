-- Every raw product row, refined, with its pack size. recency is 1 for a product's newest row.
SELECT sku_id, product_name, category, @money(cost_text) AS unit_cost,
    @whole(life_text) AS shelf_life_days, uom, ingest_date,
    row_number() OVER (
        PARTITION BY sku_id
        ORDER BY ingest_date DESC, arrived_at DESC, product_name DESC, category DESC,
            cost_text DESC, life_text DESC, uom DESC
    ) AS recency,
    regexp_extract(last_size, '[0-9.]+')::DOUBLE AS no_of_units,
    regexp_replace(lower(regexp_extract(last_size, '[A-Za-z]+')), '^l$', 'L') AS std_uom
FROM (
    SELECT * RENAME (unit_cost AS cost_text, shelf_life_days AS life_text),
        regexp_extract_all(
            product_name, '[0-9]+(\.[0-9]+)? *([mM]?[lL]|[kK]?[gG]|[pP][cC][sS])([^0-9A-Za-z]|$)'
        )[-1] AS last_size
    FROM raw_products
)
