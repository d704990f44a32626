WITH complete AS (
    SELECT * FROM ${typed_staging}
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND qty IS NOT NULL AND ts IS NOT NULL
), sales AS (
    SELECT customer_id, stock_code, ts AS sold_at, max(invoice_no) AS sale_invoice_no
    FROM complete
    WHERE live AND qty > 0
    GROUP BY ALL
)
SELECT invoice_no, c.customer_id, c.stock_code, qty AS quantity, ts AS cancelled_at, sale_invoice_no, sold_at
FROM complete AS c
ASOF LEFT JOIN sales AS s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND c.ts >= s.sold_at
WHERE cancelled
