WITH ranked AS (
    SELECT ntile(10) OVER (ORDER BY amount_spent DESC, customer_id)::INTEGER AS decile, amount_spent
    FROM ${rfm_scores}
), deciles AS (
    SELECT decile, count(*) AS customer_count, sum(amount_spent) AS total_revenue,
        (total_revenue * 100)::HUGEINT AS cents
    FROM ranked
    GROUP BY decile
)
SELECT * EXCLUDE cents,
    round(cents * 100000 // nullif(sum(cents) OVER (), 0) * 0.001, 2) AS percentage_of_total_revenue,
    round(sum(cents) OVER (ORDER BY decile) * 100000 // nullif(sum(cents) OVER (), 0) * 0.001, 2)
        AS cumulative_percentage
FROM deciles
