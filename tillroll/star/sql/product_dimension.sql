SELECT stock_code, first(description ORDER BY n DESC, description NULLS LAST) AS description
FROM (SELECT stock_code, description, count(*) AS n FROM ${typed_staging} WHERE usable GROUP BY ALL)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
