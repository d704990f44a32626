SELECT * EXCLUDE record_id FROM ${appended_lines} WHERE invoice_no IN (SELECT invoice_no FROM ${merged_invoices})
