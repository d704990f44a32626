-- One row per staging row and column.
SELECT *
FROM (SELECT row_number() OVER () AS row_id, invoice_no AS invoice, * FROM raw_transactions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
))
