WITH RECURSIVE members AS ${basket_members},
needed AS (SELECT greatest(20, (count(DISTINCT invoice_no) + 199) // 200) FROM members),
held (invoice_no, stock_codes) AS (
    SELECT DISTINCT invoice_no, []::VARCHAR[] FROM members
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code)
    FROM held JOIN members USING (invoice_no)
    WHERE len(stock_codes) = 0 OR stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= (FROM needed)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS basket_count
FROM held
WHERE len(stock_codes) > 0
GROUP BY ALL
