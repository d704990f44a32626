SELECT * FROM (VALUES
    ('products', (SELECT count(*) FROM stored_products)),
    ('customers', (SELECT count(*) FROM stored_customers)),
    ('invoices', (SELECT count(*) FROM stored_invoices)),
    ('invoice_lines', (SELECT count(*) FROM stored_invoice_lines))
) AS counts (table_name, row_count)
