WITH paid AS (SELECT * FROM stored_invoice_lines WHERE unit_price > 0), medians AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM paid
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT line_id, stock_code, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM paid JOIN medians USING (stock_code)
WHERE greatest(unit_price, median_price) > 5 * least(unit_price, median_price)
