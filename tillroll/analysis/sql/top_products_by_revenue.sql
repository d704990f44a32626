SELECT stock_code, description, sum(quantity)::BIGINT AS total_units_sold, sum(amount) AS total_revenue
FROM ${priced_lines} JOIN stored_products USING (stock_code)
GROUP BY ALL
ORDER BY 4 DESC, 1
LIMIT 10
