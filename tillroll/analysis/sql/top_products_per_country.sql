SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, stock_code))::INTEGER AS revenue_rank,
    stock_code, description, sum(quantity)::BIGINT AS total_units_sold, sum(amount) AS total_revenue
FROM ${sold_lines} JOIN ${real_products} USING (stock_code) JOIN stored_customers USING (customer_id)
WHERE country <> 'Unspecified'
GROUP BY country, stock_code, description
QUALIFY revenue_rank <= 10
