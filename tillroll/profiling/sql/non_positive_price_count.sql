SELECT count(*) FILTER (live AND price <= 0) AS non_positive_unit_price_count FROM ${typed_staging}
