SELECT customer_id, count(*) AS row_count, count(*) FILTER (cancelled) AS cancelled_rows
FROM ${typed_staging}
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (live) = 0
