SELECT count(DISTINCT customer_id) FILTER (live AND country = 'Unspecified')
    AS unique_customers_unspecified_country
FROM ${typed_staging}
