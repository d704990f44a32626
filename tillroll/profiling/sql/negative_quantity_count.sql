SELECT count(*) FILTER (live AND qty < 0) AS negative_quantity_stock_count FROM ${typed_staging}
