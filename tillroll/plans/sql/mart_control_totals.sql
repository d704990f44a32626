WITH marts (mart, row_count, summed) AS (
    SELECT 'top_products_by_revenue', count(*), sum(total_revenue) FROM ${top_products_by_revenue}
    UNION ALL SELECT 'rfm_segmented', count(*), sum(amount_spent) FROM ${rfm_segmented}
    UNION ALL SELECT 'rfm_segment_summary', count(*), sum(total_revenue) FROM ${rfm_segment_summary}
    UNION ALL SELECT 'cohort_retention', count(*), sum(returning_customers)::BIGINT FROM ${cohort_retention}
    UNION ALL SELECT 'revenue_trends', count(*), sum(monthly_revenue) FROM ${revenue_trends}
)
SELECT mart, row_count, coalesce(summed, 0)::DECIMAL(38, 2) AS control_total FROM marts
