WITH cohorts AS (
    SELECT cohort, customer_count, map(list(month_number), list(retention_rate_percentage::INTEGER)) AS rates,
        date_diff('month', strptime(cohort, '%Y-%m'), (SELECT max(invoice_date) FROM stored_invoices)) AS age
    FROM ${cohort_retention}
    GROUP BY cohort, customer_count
), filled AS (
    SELECT *, [coalesce(rates[n], 0) FOR n IN generate_series(1, age)] AS m FROM cohorts
)
SELECT cohort, customer_count,
    m[1] AS month_1, m[2] AS month_2, m[3] AS month_3, m[4] AS month_4, m[5] AS month_5, m[6] AS month_6,
    m[7] AS month_7, m[8] AS month_8, m[9] AS month_9, m[10] AS month_10, m[11] AS month_11, m[12] AS month_12
FROM filled
