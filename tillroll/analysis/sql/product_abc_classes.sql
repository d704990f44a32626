WITH earning AS (
    SELECT stock_code, sum(amount) AS total_revenue
    FROM ${priced_lines} JOIN ${real_products} USING (stock_code)
    GROUP BY ALL
    HAVING total_revenue > 0
), summed AS (
    SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC, stock_code) AS cumulative_revenue,
        sum(total_revenue) OVER () AS overall
    FROM earning
)
SELECT * EXCLUDE overall,
    CASE WHEN cumulative_revenue - total_revenue < 0.80 * overall THEN 'A'
        WHEN cumulative_revenue - total_revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM summed
