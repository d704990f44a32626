SELECT count(*) AS total_number_of_rows,
    count(*) - count(customer_id) AS number_of_missing_customer_id,
    count(customer_id) AS number_of_filled_customer_id,
    count(DISTINCT customer_id) AS number_of_unique_customers,
    count(DISTINCT customer_id) FILTER (live) AS number_of_unique_customers_successful_sales
FROM ${typed_staging}
