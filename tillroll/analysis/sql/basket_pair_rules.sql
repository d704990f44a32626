WITH members AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS support FROM ${basket_members})
SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS pair_baskets,
    count(*) / a.support AS confidence,
    count(*) / a.support / (b.support / (SELECT count(DISTINCT invoice_no) FROM members)) AS lift
FROM members AS a JOIN members AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.support, b.support
HAVING count(*) >= 10
