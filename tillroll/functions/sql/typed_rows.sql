-- Staging rows and distinct feed records, with their text read into qty, price and ts.
WITH pooled AS (
    SELECT 'staging' AS origin, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM transaction_feed
), parsed AS (
    SELECT *,
        coalesce(starts_with(invoice_no, 'C'), false) AS cancelled,
        coalesce(NOT starts_with(invoice_no, 'C'), false) AS live,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(quantity) AS INTEGER) END AS qty,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(18, 6)) END AS price,
        CASE WHEN regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                AND trim(invoice_date) >= '0001'
            THEN try_cast(trim(invoice_date) AS TIMESTAMP) END AS ts
    FROM pooled
)
SELECT *,
    qty * price::DECIMAL(28, 6) AS amount,
    CASE WHEN abs(price) < 99999999.995 THEN round(price, 2)::DECIMAL(10, 2) END AS stored_price,
    coalesce(live AND customer_id IS NOT NULL AND qty > 0 AND price > 0, false) AS sale,
    sale AND stock_code IS NOT NULL AND stored_price IS NOT NULL AS fact,
    CASE WHEN fact THEN qty * stored_price::DECIMAL(28, 2) END AS fact_amount,
    live AND length(invoice_no) <= 20 AND coalesce(length(stock_code), 0) <= 20
        AND coalesce(length(customer_id), 0) <= 10 AS usable
FROM parsed
