WITH counted AS (SELECT column_name, value, count(*) AS n FROM ${staging_cells} GROUP BY ALL)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(sum(n) FILTER (value <> trim(value, ' ')), 0)::BIGINT AS padded_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM ${staging_columns} LEFT JOIN counted USING (column_name)
GROUP BY ALL
