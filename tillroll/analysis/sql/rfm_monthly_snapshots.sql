SELECT snapshot AS month, category, count(*) AS customer_count, sum(amount_spent) AS total_revenue
FROM ${rfm_by_cutoff}
WHERE snapshot NOT IN ('now', 'before')
GROUP BY ALL
