SELECT *, invoice_date::DATE AS sale_date, date_trunc('month', invoice_date)::DATE AS period
FROM stored_invoices
