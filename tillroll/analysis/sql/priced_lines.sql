SELECT *, quantity * unit_price::DECIMAL(28, 2) AS amount FROM stored_invoice_lines
