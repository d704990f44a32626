WITH sizes AS (
    SELECT category, count(*) AS customer_count, sum(amount_spent) AS total_revenue,
        (total_revenue * 100)::HUGEINT AS cents
    FROM ${rfm_segmented}
    GROUP BY category
)
SELECT * EXCLUDE cents,
    round(cents * 10 // customer_count * 0.001, 2) AS average_revenue_per_customer,
    round(customer_count * 100000 // sum(customer_count) OVER () * 0.001, 2) AS percentage_of_total_customers,
    round(cents * 100000 // nullif(sum(cents) OVER (), 0) * 0.001, 2) AS percentage_of_total_revenue
FROM sizes
