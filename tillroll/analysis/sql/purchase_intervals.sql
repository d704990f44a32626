WITH days AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap,
        max(sale_date) OVER () - sale_date AS age
    FROM (SELECT DISTINCT customer_id, sale_date FROM ${dated_invoices})
)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap_days,
    max(gap)::INTEGER AS max_gap_days, min(age)::INTEGER AS days_since_last,
    min(age) > 2 * median(gap) AS overdue
FROM days
GROUP BY customer_id
HAVING count(*) > 1
