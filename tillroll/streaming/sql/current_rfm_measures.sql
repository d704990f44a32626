WITH purchases AS (
    SELECT customer_id, invoice_no, invoice_date, amount FROM ${sold_lines}
    UNION ALL SELECT customer_id, invoice_no, ts, fact_amount FROM ${typed_feed} WHERE fact AND ts IS NOT NULL
)
SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_no) AS invoice_count,
    sum(amount) AS amount_spent
FROM purchases
GROUP BY customer_id
