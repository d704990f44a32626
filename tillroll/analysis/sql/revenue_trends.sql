WITH months AS (
    SELECT period, sum(amount) AS earned, (earned * 100)::HUGEINT AS cents FROM ${sold_lines} GROUP BY period
)
SELECT strftime(period, '%Y-%m') AS month, earned AS monthly_revenue,
    sum(earned) OVER so_far AS running_total,
    round((cents - lag(cents) OVER so_far) * 100000 // nullif(lag(cents) OVER so_far, 0) * 0.001, 2)
        AS monthly_growth_percentage
FROM months
WINDOW so_far AS (ORDER BY period)
