WITH sums AS (
    SELECT amount_spent, r_score + f_score + m_score AS points,
        ntile(5) OVER (ORDER BY recency DESC, customer_id) + f_score + m_score AS textbook_points
    FROM ${rfm_scores}
), segments (name, low, high) AS (
    VALUES ('Top Customers', 14, 15), ('High Value Customers', 11, 13), ('Medium Value Customers', 8, 10),
        ('Low Value Customers', 5, 7), ('Lost Customers', 3, 4)
)
SELECT textbook.name AS textbook_category, present.name AS category, count(*) AS customer_count,
    sum(amount_spent) AS total_revenue
FROM sums
JOIN segments AS present ON points BETWEEN present.low AND present.high
JOIN segments AS textbook ON textbook_points BETWEEN textbook.low AND textbook.high
GROUP BY ALL
