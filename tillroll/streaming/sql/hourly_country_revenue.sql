SELECT date_trunc('hour', ts) AS hour_start, country, count(*) AS line_count, sum(qty)::BIGINT AS units,
    round(sum(amount), 2) AS revenue
FROM ${typed_feed}
WHERE sale AND sent_at BETWEEN ts - INTERVAL 24 HOUR AND ts + INTERVAL 24 HOUR
GROUP BY 1, 2
