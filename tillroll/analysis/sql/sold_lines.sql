SELECT * FROM ${priced_lines} JOIN ${dated_invoices} USING (invoice_no)
