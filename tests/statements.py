"""Map each query that has a SQL equivalent to the name of its reference SQL statement."""

from tillroll.analysis import queries as analysis
from tillroll.incremental import queries as incremental
from tillroll.plans import queries as plans
from tillroll.profiling import queries as profiling
from tillroll.quality import queries as quality
from tillroll.star import queries as star
from tillroll.streaming import queries as streaming

STATEMENTS = {
    profiling.non_cancelled_orders: "non_cancelled_orders",
    profiling.cancelled_count: "cancelled_count",
    profiling.negative_quantity_count: "negative_quantity_count",
    profiling.non_positive_price_count: "non_positive_price_count",
    profiling.row_count_summary: "row_count_summary",
    profiling.unit_price_stats: "unit_price_stats",
    profiling.unspecified_country_customers: "unspecified_country_customers",
    profiling.top_stock_codes_by_sales: "top_stock_codes_by_sales",
    profiling.customers_without_successful_sale: "customers_without_successful_sale",
    profiling.country_breakdown: "country_breakdown",
    profiling.monthly_profile: "monthly_profile",
    profiling.duplicate_line_keys: "duplicate_line_keys",
    profiling.exclusion_waterfall: "exclusion_waterfall",
    profiling.column_profile: "column_profile",
    profiling.discover_dependencies: "column_dependencies",
    profiling.description_variants: "description_variants",
    quality.not_null_violations: "not_null_violations",
    quality.domain_violations: "domain_violations",
    quality.dependency_violations: "dependency_violations",
    quality.invoice_number_gaps: "invoice_number_gaps",
    quality.star_constraint_audit: "star_constraint_audit",
    quality.unique_violations: "unique_violations",
    quality.foreign_key_violations: "foreign_key_violations",
    quality.linked_customer_accounts: "linked_customer_accounts",
    quality.stock_code_families: "stock_code_families",
    quality.key_variants: "key_variants",
    quality.repeated_exports: "repeated_exports",
    quality.reconcile_migrated_revenue: "revenue_reconciliation",
    star.build_products: "product_dimension",
    star.build_customers: "customer_dimension",
    star.build_invoices: "invoice_headers",
    star.customer_country_history: "customer_country_history",
    star.table_row_counts: "table_row_counts",
    analysis.top_products_by_revenue: "top_products_by_revenue",
    analysis.products_without_admin_codes: "real_products",
    analysis.product_performance: "product_performance",
    analysis.product_abc_classes: "product_abc_classes",
    analysis.top_products_per_country: "top_products_per_country",
    analysis.price_outliers: "price_outliers",
    analysis.price_elasticity: "price_elasticity",
    analysis.basket_pair_rules: "basket_pair_rules",
    analysis.frequent_itemsets: "frequent_itemsets",
    analysis.rfm_scores: "rfm_scores",
    analysis.rfm_segmented: "rfm_segmented",
    analysis.rfm_segment_summary: "rfm_segment_summary",
    analysis.segments_by_country: "segments_by_country",
    analysis.rfm_monthly_snapshots: "rfm_monthly_snapshots",
    analysis.rfm_segment_moves: "rfm_segment_moves",
    analysis.rfm_recency_direction: "recency_direction_effect",
    analysis.revenue_concentration: "revenue_concentration",
    analysis.cohort_retention: "cohort_retention",
    analysis.cohort_retention_matrix: "cohort_retention_matrix",
    analysis.cohort_lifetime_revenue: "cohort_lifetime_revenue",
    analysis.customer_growth_accounting: "customer_growth_accounting",
    analysis.purchase_intervals: "purchase_intervals",
    analysis.revenue_trends: "revenue_trends",
    analysis.revenue_overview: "revenue_overview",
    analysis.month_to_date_growth: "month_to_date_growth",
    analysis.rolling_daily_activity: "rolling_daily_activity",
    analysis.revenue_growth_bridge: "revenue_growth_bridge",
    analysis.double_entry_revenue: "double_entry_revenue",
    analysis.match_cancellations: "matched_cancellations",
    analysis.net_revenue_by_month: "net_revenue_by_month",
    analysis.product_return_rates: "product_return_rates",
    plans.profile_staging: "headline_figures",
    plans.migrate_star_schema: "migrated_row_counts",
    plans.publish_analysis_marts: "mart_control_totals",
    plans.resume_stopped_migration: "row_counts_around_restart",
    plans.publish_sql_catalog: "warehouse_row_counts",
    incremental.upsert_dimensions: "merged_dimensions",
    incremental.merge_invoices: "merged_invoices",
    incremental.append_invoice_lines: "appended_lines",
    incremental.merge_deliveries: "merged_row_counts",
    incremental.restate_monthly_revenue: "restated_monthly_revenue",
    streaming.stream_staging_ingest: "staged_feed",
    streaming.stream_quality_monitor: "hourly_quality",
    streaming.stream_hourly_country_revenue: "hourly_country_revenue",
    streaming.stream_quick_cancellations: "quick_cancellations",
    streaming.stream_invoice_totals: "feed_invoice_totals",
    streaming.stream_product_descriptions: "feed_product_descriptions",
    streaming.stream_order_sessions: "order_sessions",
    streaming.stream_cohort_retention: "cohort_retention",
    streaming.stream_rfm_measures: "current_rfm_measures",
}
