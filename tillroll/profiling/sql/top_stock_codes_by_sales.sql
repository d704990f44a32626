SELECT stock_code, count(*) AS number_of_successful_sales
FROM ${typed_staging}
WHERE live
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
