SELECT invoice_no, min(ts) AS invoice_date, max(f.customer_id) AS customer_id,
    count(*) FILTER (fact) AS line_count, coalesce(sum(fact_amount), 0) AS invoice_total
FROM ${typed_feed} AS f
WHERE live AND f.customer_id IS NOT NULL
GROUP BY invoice_no
