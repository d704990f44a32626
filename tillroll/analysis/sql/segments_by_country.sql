SELECT country, category, count(*) AS customer_count, sum(amount_spent) AS total_revenue
FROM ${rfm_by_cutoff}
WHERE snapshot = 'now' AND country <> 'Unspecified'
GROUP BY ALL
