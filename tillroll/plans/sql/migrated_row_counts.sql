SELECT * FROM (VALUES
    ('products', (SELECT count(*) FROM ${product_dimension})),
    ('customers', (SELECT count(*) FROM ${customer_dimension})),
    ('invoices', (SELECT count(*) FROM ${invoice_headers})),
    ('invoice_lines', (SELECT count(*) FROM ${fact_lines}))
) AS counts (table_name, row_count)
