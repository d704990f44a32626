SELECT count(*) AS number_of_orders,
    sum(qty)::BIGINT AS quantity,
    round(sum(amount), 2) AS total_revenue,
    round((sum(price) * 1000000)::HUGEINT // (count(*) * 1000) * 0.001, 2) AS average_unit_price,
    max(price) AS maximum_unit_price,
    min(price) AS minimum_unit_price,
    country
FROM ${typed_staging}
WHERE sale
GROUP BY country
