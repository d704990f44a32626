SELECT column_name, invoice AS invoice_no, count(*) AS row_count
FROM ${staging_cells}
WHERE value IS NULL AND column_name <> 'description' AND starts_with(invoice, 'C') IS NOT TRUE
GROUP BY ALL
