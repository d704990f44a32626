WITH staged (relation_name, row_count) AS (
    SELECT 'raw_transactions', count(*) FROM raw_transactions
    UNION ALL SELECT 'non_cancelled_orders', count(*) FROM ${non_cancelled_orders}
), copied AS ${star_and_view_counts}, migrated AS (
    WITH stored_products AS ${product_dimension},
        stored_customers AS ${customer_dimension},
        stored_invoices AS ${invoice_headers},
        stored_invoice_lines AS (SELECT row_number() OVER () AS line_id, * FROM ${fact_lines})
    SELECT * FROM ${star_and_view_counts}
)
SELECT 'created' AS moment, relation_name, 0::BIGINT AS row_count FROM staged
UNION ALL SELECT unnest(['loaded', 'migrated']), * FROM staged
UNION ALL SELECT unnest(['created', 'loaded']), * FROM copied
UNION ALL SELECT 'migrated', * FROM migrated
