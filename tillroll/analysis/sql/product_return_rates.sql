SELECT stock_code,
    sum(if(live, greatest(qty, 0), 0))::BIGINT AS units_sold,
    sum(if(cancelled, abs(qty::BIGINT), 0))::BIGINT AS units_cancelled,
    -sum(if(live, least(qty, 0), 0))::BIGINT AS units_written_off,
    round(units_cancelled::HUGEINT * 100000 // nullif(units_sold, 0) * 0.001, 2) AS return_percentage
FROM ${typed_staging}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND qty <> 0
GROUP BY stock_code
