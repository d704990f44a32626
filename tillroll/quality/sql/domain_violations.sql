WITH staged AS ${typed_staging}, flaws (column_name, bad_value, problem) AS (
    SELECT 'invoice_no', invoice_no, 'too_long' FROM staged WHERE length(invoice_no) > 20
    UNION ALL SELECT 'stock_code', stock_code, 'too_long' FROM staged WHERE length(stock_code) > 20
    UNION ALL SELECT 'customer_id', customer_id, 'too_long' FROM staged WHERE length(customer_id) > 10
    UNION ALL SELECT 'quantity', quantity, 'bad_type' FROM staged WHERE qty IS NULL
    UNION ALL SELECT 'unit_price', unit_price, 'bad_type' FROM staged WHERE stored_price IS NULL
    UNION ALL SELECT 'invoice_date', invoice_date, 'bad_type' FROM staged WHERE ts IS NULL
)
SELECT *, count(*) AS row_count FROM flaws WHERE bad_value IS NOT NULL GROUP BY ALL
