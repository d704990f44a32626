WITH live AS (SELECT * FROM transaction_feed WHERE NOT starts_with(invoice_no, 'C')),
pooled (table_name, key_value, rest) AS (
    SELECT 'products', stock_code, [description] FROM live
    UNION SELECT 'customers', customer_id, [country] FROM live WHERE customer_id IS NOT NULL
    UNION SELECT 'invoices', invoice_no, [invoice_date, customer_id] FROM live WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'products', stock_code, NULL FROM stored_products
    UNION ALL SELECT 'customers', customer_id, NULL FROM stored_customers
    UNION ALL SELECT 'invoices', invoice_no, NULL FROM stored_invoices
)
SELECT table_name, key_value, count(*) - count(rest) AS stored_rows, count(rest) AS new_rows
FROM pooled
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
