WITH pool (invoice_no, ts, buyer) AS (
    SELECT * FROM stored_invoices
    UNION ALL SELECT invoice_no, ts, customer_id FROM ${typed_feed} WHERE live AND customer_id IS NOT NULL
), merged AS (
    SELECT invoice_no, min(ts) AS invoice_date, max(buyer) AS customer_id FROM pool GROUP BY ALL HAVING count(ts) > 0
)
SELECT merged.*,
    CASE WHEN kept.invoice_no IS NULL THEN 'inserted'
        WHEN kept.invoice_date = merged.invoice_date AND kept.customer_id = merged.customer_id THEN 'unchanged'
        ELSE 'updated' END AS action
FROM merged LEFT JOIN stored_invoices AS kept ON kept.invoice_no = merged.invoice_no
