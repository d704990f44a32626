WITH scored AS ${rfm_by_cutoff}
SELECT coalesce(a.category, 'New') AS from_category, b.category AS to_category, count(*) AS customer_count
FROM scored AS b LEFT JOIN scored AS a ON a.customer_id = b.customer_id AND a.snapshot = 'before'
WHERE b.snapshot = 'now'
GROUP BY ALL
