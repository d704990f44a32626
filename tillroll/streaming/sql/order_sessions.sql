WITH marked AS (
    SELECT customer_id, invoice_no, ts,
        coalesce(ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ${typed_feed}
    WHERE live AND customer_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY ts) AS visit FROM marked
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS record_count,
    count(DISTINCT invoice_no) AS invoice_count
FROM numbered
GROUP BY customer_id, visit
