WITH feed AS (SELECT DISTINCT * FROM transaction_feed),
orphans (child_table, column_name, missing_value) AS (
    SELECT 'stored_invoices', 'customer_id', customer_id
        FROM stored_invoices ANTI JOIN stored_customers USING (customer_id)
    UNION ALL SELECT 'stored_invoice_lines', 'invoice_no', invoice_no
        FROM stored_invoice_lines ANTI JOIN stored_invoices USING (invoice_no)
    UNION ALL SELECT 'stored_invoice_lines', 'stock_code', stock_code
        FROM stored_invoice_lines ANTI JOIN stored_products USING (stock_code)
    UNION ALL SELECT 'transaction_feed', 'customer_id', customer_id
        FROM feed ANTI JOIN stored_customers USING (customer_id)
    UNION ALL SELECT 'transaction_feed', 'stock_code', stock_code
        FROM feed ANTI JOIN stored_products USING (stock_code)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
