WITH used AS (
    SELECT DISTINCT try_cast(regexp_extract(invoice_no, '[0-9]+') AS BIGINT) AS n
    FROM raw_transactions
    WHERE regexp_full_match(trim(invoice_no, ' '), '[A-Za-z]?[0-9]{1,18}')
)
SELECT n + 1 AS gap_start, lead(n) OVER (ORDER BY n) - 1 AS gap_end, gap_end - n AS missing_count
FROM used
QUALIFY missing_count > 0
