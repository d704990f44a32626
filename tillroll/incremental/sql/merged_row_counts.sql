WITH fitting AS MATERIALIZED ${fitting_feed}, actions AS (
    WITH transaction_feed AS (SELECT * FROM fitting)
    SELECT table_name, action FROM ${merged_dimensions}
    UNION ALL SELECT 'invoices', action FROM ${merged_invoices}
    UNION ALL SELECT 'invoice_lines', 'inserted' FROM ${dated_new_lines}
)
SELECT table_name,
    count(*) FILTER (action = 'inserted') AS inserted_rows,
    count(*) FILTER (action = 'updated') AS updated_rows
FROM ${table_row_counts} LEFT JOIN actions USING (table_name)
GROUP BY table_name
