WITH keys AS (
    SELECT 'stock_code' AS column_name, stock_code AS key_value FROM ${non_cancelled_orders}
    UNION ALL
    SELECT 'customer_id', customer_id FROM ${non_cancelled_orders}
), spellings AS (
    SELECT column_name, key_value, count(*) AS row_count,
        translate(key_value, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM keys
    WHERE key_value IS NOT NULL
    GROUP BY column_name, key_value
)
SELECT column_name, key_value,
    first_value(key_value) OVER (
        PARTITION BY column_name, regexp_replace(trim(regexp_replace(capitals, ' +', ' ', 'g'), ' '), '\.0$', '')
        ORDER BY row_count DESC, key_value
    ) AS usual_value,
    row_count
FROM spellings
QUALIFY key_value <> usual_value
