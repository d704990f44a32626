WITH all_lines AS (
    SELECT invoice_no, amount FROM ${priced_lines}
    UNION ALL SELECT invoice_no, fact_amount FROM ${typed_feed} WHERE fact
), entries (invoice_date, published, restated) AS (
    SELECT invoice_date, amount, 0 FROM ${sold_lines}
    UNION ALL SELECT invoice_date, 0, amount FROM all_lines JOIN ${merged_invoices} USING (invoice_no)
)
SELECT strftime(invoice_date, '%Y-%m') AS month, sum(published) AS published_revenue,
    sum(restated) AS restated_revenue, sum(restated - published) AS difference
FROM entries
GROUP BY 1
