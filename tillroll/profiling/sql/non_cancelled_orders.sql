SELECT * FROM raw_transactions WHERE NOT starts_with(invoice_no, 'C')
