WITH wordings AS (
    SELECT stock_code, description, folded, count(*) AS row_count
    FROM ${non_cancelled_orders} LEFT JOIN ${folded_descriptions} USING (description)
    GROUP BY ALL
), mains AS (
    SELECT DISTINCT ON (stock_code) stock_code, description AS main_description, folded AS main_folded
    FROM wordings
    WHERE description IS NOT NULL
    ORDER BY stock_code, row_count DESC, description
), pairs AS (
    -- levenshtein counts bytes, so each pair is first rewritten in one-byte letters.
    SELECT *,
        array_to_string(list_distinct(string_split(folded || main_folded, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS bytes
    FROM wordings JOIN mains USING (stock_code)
    WHERE description IS DISTINCT FROM main_description
)
SELECT stock_code, description, main_description, row_count,
    CASE
        WHEN description IS NULL THEN 'missing'
        WHEN folded = main_folded THEN 'case_or_space'
        WHEN levenshtein(translate(folded, letters, bytes), translate(main_folded, letters, bytes)) <= 2
            THEN 'typo'
        ELSE 'other'
    END AS kind
FROM pairs
