SELECT printf('%04d', year(ts)) AS year,
    rpad(monthname(ts), 9, ' ') AS month,
    round(sum(amount), 2) AS monthly_revenue,
    round((sum(price) * 1000000)::HUGEINT // (count(*) * 1000) * 0.001, 2) AS average_unit_price,
    sum(qty)::BIGINT AS quantity
FROM ${typed_staging}
WHERE sale AND ts IS NOT NULL AND country <> 'Unspecified'
GROUP BY 1, 2
