WITH cells AS (
    SELECT joined, date_diff('month', joined, period)::INTEGER AS month_number,
        count(DISTINCT customer_id) AS returning_customers
    FROM ${cohort_invoices}
    GROUP BY ALL
)
SELECT strftime(joined, '%Y-%m') AS cohort,
    max(returning_customers) OVER (PARTITION BY joined) AS customer_count,
    month_number, returning_customers,
    (100 * returning_customers // customer_count)::DECIMAL(5, 2) AS retention_rate_percentage
FROM cells
WHERE month_number <= 12
