SELECT upper(trim(d.carrier, ' ')) AS carrier,
    date_trunc('month', actual_delivery_date)::DATE AS delivery_month, count(*) AS delivery_count,
    count(*) FILTER (actual_delivery_date < expected_delivery_date) AS early_count,
    count(*) FILTER (actual_delivery_date = expected_delivery_date) AS on_day_count,
    count(*) FILTER (actual_delivery_date > expected_delivery_date) AS late_count,
    count(*) FILTER (actual_delivery_date > expected_delivery_date
        AND upper(delivery_status) = 'ON TIME')
        AS contradicted_count,
    (early_count + on_day_count) / delivery_count AS kept_rate
FROM delivery_fact d JOIN order_fact USING (order_id)
WHERE actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL
GROUP BY upper(trim(d.carrier, ' ')), delivery_month
