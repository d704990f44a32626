SELECT stock_code, description, sum(quantity)::BIGINT AS total_units_sold, sum(amount) AS total_revenue,
    count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
    row_number() OVER (ORDER BY sum(amount) DESC, stock_code) AS revenue_rank
FROM ${sold_lines} JOIN ${real_products} USING (stock_code)
GROUP BY stock_code, description
