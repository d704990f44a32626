WITH live AS ${non_cancelled_orders}, seen (rule_name, key_1, key_2, dependent) AS (
    SELECT 'product', stock_code, NULL, [description] FROM live
    UNION ALL SELECT 'customer', customer_id, NULL, [country] FROM live
    UNION ALL SELECT 'invoice', invoice_no, NULL, [invoice_date, customer_id] FROM live
    UNION ALL SELECT 'line', invoice_no, stock_code, [quantity, unit_price] FROM live
        WHERE stock_code IS NOT NULL
    UNION ALL SELECT 'customer_product', stock_code, customer_id, [quantity, unit_price] FROM live
        WHERE customer_id IS NOT NULL
)
SELECT rule_name, key_1, key_2, count(DISTINCT dependent) AS distinct_values, count(*) AS row_count
FROM seen
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
