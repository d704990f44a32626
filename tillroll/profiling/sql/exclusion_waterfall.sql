SELECT CASE
        WHEN invoice_no IS NULL THEN 'no_invoice'
        WHEN cancelled THEN 'cancelled'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN stock_code IS NULL THEN 'no_stock_code'
        WHEN amount IS NULL THEN 'no_number'
        WHEN qty <= 0 THEN 'non_positive_quantity'
        WHEN price <= 0 THEN 'non_positive_price'
        ELSE 'kept'
    END AS reason,
    count(*) AS row_count,
    round(coalesce(sum(s.amount), 0), 2) AS amount
FROM ${typed_staging} AS s
GROUP BY 1
