WITH records AS ${typed_feed}
SELECT s.record_id AS sale_record_id, c.record_id AS cancellation_record_id, customer_id, stock_code,
    s.ts AS sold_at, c.ts AS cancelled_at
FROM records AS s JOIN records AS c USING (customer_id, stock_code)
WHERE s.live AND s.qty > 0 AND c.cancelled AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 24 HOUR
