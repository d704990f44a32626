SELECT *, min(period) OVER (PARTITION BY customer_id) AS joined FROM ${dated_invoices}
