-- Scores and segments from the invoices up to each cutoff: 'now', 90 days 'before', and each month's end.
WITH cutoffs (snapshot, last_day) AS (
    SELECT 'now', max(sale_date) FROM ${dated_invoices}
    UNION SELECT 'before', max(sale_date) - 90 FROM ${dated_invoices}
    UNION SELECT strftime(period, '%Y-%m'), last_day(period) FROM ${dated_invoices}
), measured AS (
    SELECT snapshot, customer_id, country, max(invoice_date) AS last_purchase_date,
        (last_day + 1 - max(sale_date))::INTEGER AS recency,
        count(DISTINCT invoice_no) AS invoice_count, sum(amount) AS amount_spent
    FROM ${sold_lines} JOIN stored_customers USING (customer_id) JOIN cutoffs ON sale_date <= last_day
    GROUP BY snapshot, last_day, customer_id, country
), scored AS (
    SELECT *,
        (ntile(5) OVER (PARTITION BY snapshot ORDER BY recency, customer_id))::INTEGER AS r_score,
        (ntile(5) OVER (PARTITION BY snapshot ORDER BY invoice_count, customer_id))::INTEGER AS f_score,
        (ntile(5) OVER (PARTITION BY snapshot ORDER BY amount_spent, customer_id))::INTEGER AS m_score
    FROM measured
)
SELECT *,
    ['Lost Customers', 'Low Value Customers', 'Medium Value Customers', 'High Value Customers', 'Top Customers']
        [(r_score + f_score + m_score + 1) // 3] AS category
FROM scored
