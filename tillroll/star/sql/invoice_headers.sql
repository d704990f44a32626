SELECT invoice_no, min(ts) AS invoice_date, max(s.customer_id) AS customer_id
FROM ${typed_staging} AS s
WHERE usable AND s.customer_id IS NOT NULL
GROUP BY invoice_no
HAVING count(ts) > 0
