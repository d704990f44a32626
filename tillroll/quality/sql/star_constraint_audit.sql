WITH nulls AS (
    SELECT 'products' AS table_name, count(*) - count(stock_code) AS stock_code FROM stored_products
    UNION ALL BY NAME SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) FROM stored_customers
    UNION ALL BY NAME SELECT 'invoices' AS table_name, count(*) - count(COLUMNS(*)) FROM stored_invoices
    UNION ALL BY NAME SELECT 'invoice_lines' AS table_name, count(*) - count(COLUMNS(*)) FROM stored_invoice_lines
)
SELECT table_name, 'not_null' AS rule, column_name, violating_rows
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE violating_rows)
UNION ALL SELECT 'products', 'primary_key', 'stock_code', count(*) - count(DISTINCT stock_code)
    FROM stored_products
UNION ALL SELECT 'customers', 'primary_key', 'customer_id', count(*) - count(DISTINCT customer_id)
    FROM stored_customers
UNION ALL SELECT 'invoices', 'primary_key', 'invoice_no', count(*) - count(DISTINCT invoice_no)
    FROM stored_invoices
UNION ALL SELECT 'invoice_lines', 'primary_key', 'line_id', count(*) - count(DISTINCT line_id)
    FROM stored_invoice_lines
UNION ALL SELECT 'invoices', 'foreign_key', 'customer_id', count(customer_id)
    FROM stored_invoices ANTI JOIN stored_customers USING (customer_id)
UNION ALL SELECT 'invoice_lines', 'foreign_key', 'invoice_no', count(invoice_no)
    FROM stored_invoice_lines ANTI JOIN stored_invoices USING (invoice_no)
UNION ALL SELECT 'invoice_lines', 'foreign_key', 'stock_code', count(stock_code)
    FROM stored_invoice_lines ANTI JOIN stored_products USING (stock_code)
