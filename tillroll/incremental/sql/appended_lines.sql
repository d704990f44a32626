SELECT row_number() OVER (ORDER BY record_id) + (SELECT coalesce(max(line_id), 0) FROM stored_invoice_lines)
        AS line_id,
    record_id, invoice_no, stock_code, qty AS quantity, stored_price AS unit_price
FROM ${typed_feed}
WHERE fact
