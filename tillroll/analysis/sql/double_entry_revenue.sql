WITH marked AS (
    SELECT *, line_id > min(line_id) OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price) AS surplus
    FROM ${sold_lines}
)
SELECT strftime(period, '%Y-%m') AS month, count(*) AS line_count, sum(amount) AS revenue,
    count(*) FILTER (surplus) AS surplus_lines, coalesce(sum(amount) FILTER (surplus), 0) AS surplus_revenue,
    count(DISTINCT invoice_no) FILTER (surplus) AS affected_invoices
FROM marked
GROUP BY period
