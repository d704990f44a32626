SELECT strftime(period, '%Y-%m') AS month, country, sum(amount) AS revenue, sum(quantity)::BIGINT AS units,
    count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
    round((revenue * 1000)::HUGEINT // invoice_count * 0.001, 2) AS average_invoice_value
FROM ${sold_lines} JOIN stored_customers USING (customer_id)
GROUP BY CUBE (period, country)
HAVING country IS DISTINCT FROM 'Unspecified' AND count(*) > 0
