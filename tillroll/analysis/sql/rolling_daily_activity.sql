WITH sold AS (
    SELECT sale_date AS sold_on, customer_id, sum(amount) AS amount FROM ${sold_lines} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sale_date FROM sold
)
SELECT sale_date,
    coalesce(sum(amount) FILTER (sold_on = sale_date), 0) AS revenue,
    coalesce(sum(amount) FILTER (sold_on > sale_date - 7), 0) AS revenue_7d,
    coalesce(sum(amount) FILTER (sold_on > sale_date - 28), 0) AS revenue_28d,
    count(DISTINCT customer_id) FILTER (sold_on > sale_date - 28) AS customers_28d,
    count(DISTINCT customer_id) AS customers_90d
FROM calendar LEFT JOIN sold ON sold_on BETWEEN sale_date - 89 AND sale_date
GROUP BY sale_date
