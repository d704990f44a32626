SELECT counts.total_number_of_rows,
    ${cancelled_count} AS number_of_cancelled_orders,
    counts.* EXCLUDE total_number_of_rows,
    (SELECT count(*) FROM ${customers_without_successful_sale}) AS number_of_unique_customers_not_successful_sales,
    ${negative_quantity_count} AS negative_quantity_stock_count,
    ${non_positive_price_count} AS non_positive_unit_price_count,
    ${unspecified_country_customers} AS unique_customers_unspecified_country,
    prices.*
FROM ${row_count_summary} AS counts POSITIONAL JOIN ${unit_price_stats} AS prices
