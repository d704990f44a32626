SELECT invoice_no, stock_code, count(*) AS row_count
FROM ${typed_staging}
WHERE live
GROUP BY ALL
HAVING row_count > 1
