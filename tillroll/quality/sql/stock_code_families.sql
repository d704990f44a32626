WITH RECURSIVE ties AS (
    SELECT DISTINCT stock_code, nullif(folded, '') AS wording
    FROM ${typed_staging} LEFT JOIN ${folded_descriptions} USING (description)
    WHERE live AND stock_code IS NOT NULL AND price > 0
), links AS (
    SELECT DISTINCT a.stock_code AS here, b.stock_code AS there FROM ties AS a JOIN ties AS b USING (wording)
), reached (stock_code, here) AS (
    SELECT stock_code, stock_code FROM ties
    UNION SELECT stock_code, there FROM reached JOIN links USING (here)
)
SELECT stock_code, min(here) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
