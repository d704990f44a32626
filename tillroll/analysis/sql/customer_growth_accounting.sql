WITH active AS (SELECT DISTINCT customer_id, period, joined FROM ${cohort_invoices}), carried AS (
    SELECT customer_id, (period + INTERVAL 1 MONTH)::DATE AS period, true AS was_active FROM active
), calendar AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM active
)
SELECT strftime(period, '%Y-%m') AS month,
    count(joined) AS active_customers,
    count(*) FILTER (joined = period) AS new_customers,
    count(joined) FILTER (was_active) AS retained_customers,
    count(*) FILTER (joined < period AND was_active IS NULL) AS reactivated_customers,
    count(was_active) FILTER (joined IS NULL) AS lapsed_customers
FROM calendar LEFT JOIN (FROM active FULL JOIN carried USING (customer_id, period)) USING (period)
GROUP BY period
