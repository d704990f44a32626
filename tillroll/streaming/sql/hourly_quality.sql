SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS record_count,
    count(*) FILTER (cancelled) AS cancelled_count,
    count(*) - count(customer_id) AS missing_customer_count,
    count(*) FILTER (live AND qty < 0) AS negative_quantity_count,
    count(*) FILTER (live AND price <= 0) AS non_positive_price_count,
    count(*) FILTER (
        quantity IS NOT NULL AND qty IS NULL OR unit_price IS NOT NULL AND price IS NULL
        OR invoice_date IS NOT NULL AND ts IS NULL
    ) AS unreadable_count
FROM ${typed_feed}
GROUP BY 1
