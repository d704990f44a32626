WITH sold AS (SELECT *, day(max(sale_date) OVER ())::INTEGER AS cutoff_day FROM ${sold_lines}), months AS (
    SELECT period, cutoff_day, coalesce(sum(amount) FILTER (day(sale_date) <= cutoff_day), 0) AS earned,
        (earned * 100)::HUGEINT AS cents
    FROM sold
    GROUP BY period, cutoff_day
)
SELECT strftime(a.period, '%Y-%m') AS month, a.cutoff_day, a.earned AS revenue_to_date,
    round((a.cents - m.cents) * 100000 // nullif(m.cents, 0) * 0.001, 2) AS month_growth_percentage,
    round((a.cents - y.cents) * 100000 // nullif(y.cents, 0) * 0.001, 2) AS year_growth_percentage
FROM months AS a
LEFT JOIN months AS m ON m.period = a.period - INTERVAL 1 MONTH
LEFT JOIN months AS y ON y.period = a.period - INTERVAL 12 MONTH
