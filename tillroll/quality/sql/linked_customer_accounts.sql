WITH RECURSIVE ties AS (
    SELECT DISTINCT customer_id, invoice_no FROM ${non_cancelled_orders} WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM ties AS a JOIN ties AS b USING (invoice_no)
), reached (customer_id, here) AS (
    SELECT customer_id, customer_id FROM ties
    UNION SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
