SELECT DISTINCT invoice_no, stock_code FROM stored_invoice_lines JOIN ${real_products} USING (stock_code)
