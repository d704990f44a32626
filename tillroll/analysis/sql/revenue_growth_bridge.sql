WITH sold AS (
    SELECT period, stock_code, sum(quantity) AS units, sum(amount) AS earned,
        dense_rank() OVER (ORDER BY period) AS step
    FROM ${sold_lines}
    WHERE quantity > 0
    GROUP BY period, stock_code
), bridged AS (
    SELECT coalesce(b.step, a.step + 1) AS step, max(b.period) AS period,
        sum(b.earned) - sum(a.earned) AS revenue_change,
        coalesce(sum(b.earned) FILTER (a.step IS NULL), 0) AS added_revenue,
        coalesce(sum(a.earned) FILTER (b.step IS NULL), 0) AS dropped_revenue,
        coalesce(sum(round((b.units - a.units) * (a.earned * 1000)::HUGEINT // a.units * 0.001, 2)), 0)
            AS volume_effect
    FROM sold AS a FULL JOIN sold AS b ON b.stock_code = a.stock_code AND b.step = a.step + 1
    GROUP BY 1
)
SELECT strftime(period, '%Y-%m') AS month, * EXCLUDE (step, period),
    revenue_change - added_revenue + dropped_revenue - volume_effect AS price_effect
FROM bridged
WHERE revenue_change IS NOT NULL
