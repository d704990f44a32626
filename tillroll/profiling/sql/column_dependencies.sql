WITH cells AS MATERIALIZED (
    SELECT * FROM ${staging_cells} WHERE NOT starts_with(invoice, 'C')
), seen AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value AS key, b.value, count(*) AS n
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.column_name <> b.column_name
    WHERE a.value IS NOT NULL
    GROUP BY ALL
), keys AS (
    SELECT determinant, dependent, key, count(*) AS variants, sum(n) - max(n) AS excess FROM seen GROUP BY ALL
), pairs AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent
    FROM ${staging_columns} AS a JOIN ${staging_columns} AS b ON a.column_name <> b.column_name
)
SELECT determinant, dependent,
    count(key) AS key_count,
    count(*) FILTER (variants > 1) AS violating_keys,
    coalesce(sum(excess), 0)::BIGINT AS rows_to_remove
FROM pairs LEFT JOIN keys USING (determinant, dependent)
GROUP BY ALL
