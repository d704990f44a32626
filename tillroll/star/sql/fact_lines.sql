-- The fact table without line_id, since any line may have any of the numbers.
SELECT invoice_no, stock_code, qty AS quantity, stored_price AS unit_price
FROM ${typed_staging} SEMI JOIN ${invoice_headers} USING (invoice_no)
WHERE usable AND fact
