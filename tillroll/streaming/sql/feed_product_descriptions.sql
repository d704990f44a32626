SELECT stock_code, first(description ORDER BY n DESC, description NULLS LAST) AS description,
    max(n) AS description_records, sum(n)::BIGINT AS total_records
FROM (SELECT stock_code, description, count(*) AS n FROM ${typed_feed} WHERE live GROUP BY ALL)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
