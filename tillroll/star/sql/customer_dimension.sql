SELECT customer_id, first(country ORDER BY n DESC, country NULLS LAST) AS country
FROM (SELECT customer_id, country, count(*) AS n FROM ${typed_staging} WHERE usable GROUP BY ALL)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
