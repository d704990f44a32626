WITH invoices AS ${cohort_invoices}, cohorts AS (
    SELECT joined, count(DISTINCT customer_id) AS customer_count,
        date_diff('month', joined, (SELECT max(period) FROM invoices)) AS age
    FROM invoices
    GROUP BY joined
), earned AS (
    SELECT joined, date_diff('month', joined, period) AS step, sum(amount) AS amount
    FROM invoices JOIN ${priced_lines} USING (invoice_no)
    GROUP BY ALL
)
SELECT strftime(joined, '%Y-%m') AS cohort, step::INTEGER AS month_number, customer_count,
    coalesce(amount, 0) AS revenue,
    sum(revenue) OVER (PARTITION BY joined ORDER BY step) AS cumulative_revenue,
    round((cumulative_revenue * 1000)::HUGEINT // customer_count * 0.001, 2) AS cumulative_per_customer
FROM (SELECT *, unnest(range(age + 1)) AS step FROM cohorts) LEFT JOIN earned USING (joined, step)
