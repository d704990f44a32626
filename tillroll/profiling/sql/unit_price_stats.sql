-- Quotients are cut off after three decimals in whole numbers, then rounded, to stay exact.
SELECT round((sum(price) * 1000000)::HUGEINT // (count(*) * 1000) * 0.001, 2) AS average_unit_price,
    max(price) AS maximum_unit_price,
    min(price) AS minimum_unit_price
FROM ${typed_staging}
WHERE live AND customer_id IS NOT NULL AND price > 0 AND country <> 'Unspecified'
