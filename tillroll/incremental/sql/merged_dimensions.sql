WITH live AS (SELECT * FROM ${typed_feed} WHERE live), votes (table_name, key_value, offered, n) AS (
    SELECT 'products', stock_code, description, count(*) FROM live GROUP BY 2, 3
    UNION ALL SELECT 'customers', customer_id, country, count(*) FROM live GROUP BY 2, 3
), incoming AS (
    SELECT table_name, key_value, first(offered ORDER BY offered IS NULL, n DESC, offered) AS chosen
    FROM votes
    WHERE key_value IS NOT NULL
    GROUP BY ALL
), kept (table_name, key_value, held, known) AS (
    SELECT 'products', *, true FROM stored_products UNION ALL SELECT 'customers', *, true FROM stored_customers
)
SELECT table_name, key_value, coalesce(chosen, held) AS attribute,
    CASE WHEN known IS NULL THEN 'inserted' WHEN attribute IS DISTINCT FROM held THEN 'updated'
        ELSE 'unchanged' END AS action
FROM kept FULL JOIN incoming USING (table_name, key_value)
