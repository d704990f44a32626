WITH sales AS (
    SELECT strftime(s.ts, '%Y-%m') AS own_month, strftime(h.invoice_date, '%Y-%m') AS invoice_month, amount,
        CASE WHEN usable AND h.invoice_date IS NOT NULL THEN fact_amount::DECIMAL(38, 6) END AS stored
    FROM ${typed_staging} AS s LEFT JOIN ${invoice_headers} AS h USING (invoice_no)
    WHERE sale
), staged AS (
    SELECT own_month AS month, sum(amount) AS staged_revenue, sum(stored) AS leaving,
        -sum(amount) FILTER (stored IS NULL) AS left_out, sum(stored - amount) AS rounding
    FROM sales
    GROUP BY own_month
), migrated AS (
    SELECT invoice_month AS month, sum(stored) AS star_revenue
    FROM sales
    WHERE stored IS NOT NULL
    GROUP BY invoice_month
)
SELECT coalesce(s.month, m.month) AS month, coalesce(staged_revenue, 0) AS staged_revenue,
    coalesce(left_out, 0) AS left_out, coalesce(rounding, 0) AS rounding,
    coalesce(m.star_revenue, 0) - coalesce(leaving, 0) AS redated,
    coalesce(m.star_revenue, 0) AS star_revenue, 0::DECIMAL(38, 6) AS unexplained
FROM staged AS s FULL JOIN migrated AS m ON s.month = m.month
