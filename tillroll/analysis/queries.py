"""Analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analysis import baskets, cohorts, prices, products, returns, revenue, rfm
from tillroll.analysis.sales import real_products
from tillroll.plans.extracts import publish_cancellations, publish_monthly_segments
from tillroll.sources.scratch import scratch_location
from tillroll.sources.tables import read_staging, read_star_schema


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue.

    Postage and other charges count as products here. Ties are broken by ascending stock code.
    """
    return products.top_products_by_revenue(read_star_schema(spark, data_dir))


def products_without_admin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, excluding postage and other charges."""
    return real_products(read_star_schema(spark, data_dir).products)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, invoice and customer counts, and revenue rank for each merchandise product.

    Invoice and customer counts are exact distinct counts. Charges such as postage are excluded.
    """
    return products.product_performance(read_star_schema(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share.

    Class A covers the first 80% of merchandise revenue, and class B the next 15%.
    """
    return products.assign_abc_classes(read_star_schema(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchandise products by revenue for each country.

    Uses the customer's country and excludes "Unspecified". Ties are broken by ascending stock code.
    """
    return products.top_products_per_country(read_star_schema(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines whose price is an outlier relative to the product's median.

    Outliers are over five times or under a fifth of the median, which catches misplaced decimal
    points. Only products with at least ten paid lines are checked.
    """
    return prices.price_outliers(read_star_schema(spark, data_dir).invoice_lines)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product.

    Elasticity is the least-squares slope of log quantity on log price, for products with at least
    30 lines and two distinct prices.
    """
    return prices.price_elasticity(read_star_schema(spark, data_dir).invoice_lines)


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for products bought on the same invoice, with confidence and lift.

    Each pair of merchandise products that shares at least ten invoices yields a rule in both
    directions. Lift above 1 means that they co-occur more often than expected by chance.
    """
    return baskets.mine_pairwise_rules(read_star_schema(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from products bought on the same invoice.

    An itemset must appear on at least 0.5% of the invoices that contain merchandise, and on at
    least 20 invoices. Counts are exact.
    """
    return baskets.mine_frequent_itemsets(read_star_schema(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value with exact quintile scores.

    Each score increases with its metric, so the most recent buyers have r_score 1. Ties are broken
    by customer ID, so equal values can receive different scores.
    """
    return rfm.with_scores(rfm.measures(read_star_schema(spark, data_dir)))


def rfm_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of five RFM segments and register a temp view.

    The segment is based on the sum of the three scores from `rfm_scores`. Customers whose invoices
    have no lines are excluded.
    """
    segments = rfm.segment_customers(read_star_schema(spark, data_dir))
    segments.createOrReplaceTempView("rfm_segmented")
    return segments


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, revenue and their shares for each RFM segment.

    Shares are relative to all scored customers and their total spend. Segments are sorted by
    descending revenue.
    """
    return rfm.summarize_segments(
        rfm.segment_customers(read_star_schema(spark, data_dir))
    )


def segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and revenue by RFM segment and country.

    Customers are scored across all countries, and those in "Unspecified" are filtered out
    afterwards.
    """
    return rfm.segments_by_country(read_star_schema(spark, data_dir))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of each customer's segment and return the segment sizes.

    Each month is scored independently from the invoices up to its end, which avoids look-ahead bias.
    """
    return publish_monthly_segments(
        read_star_schema(spark, data_dir), scratch_location(spark, "segments")
    )


def rfm_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments over the last 90 days.

    Customers with no purchases as of 90 days before the latest invoice transition from "New".
    """
    return rfm.count_segment_transitions(read_star_schema(spark, data_dir))


def rfm_recency_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published segments with those produced by reversing the recency score.

    The published segments give recent buyers the low score, which is the reverse of standard RFM.
    This reports the customers and revenue that would change segment.
    """
    return rfm.recency_direction_effect(read_star_schema(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of each customer decile, highest spenders first."""
    return rfm.revenue_concentration(read_star_schema(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's monthly retention over its next twelve months and register a temp view.

    Customers are grouped into cohorts by the month of their first invoice. Rates are truncated to
    whole percentages, and months with no returning customers are omitted.
    """
    retention = cohorts.cohort_retention(read_star_schema(spark, data_dir).invoices)
    retention.createOrReplaceTempView("cohort_retention")
    return retention


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention to one row per cohort and one column per month offset, for a heat map.

    Months with no returning customers are 0. Months after the latest invoice are null.
    """
    return cohorts.build_retention_matrix(read_star_schema(spark, data_dir).invoices)


def cohort_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired customer over each cohort's lifetime.

    Every month up to that of the latest invoice has a row, even if the cohort made no purchases.
    """
    return cohorts.cohort_lifetime_revenue(read_star_schema(spark, data_dir))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    The first three sum to the month's active customers. Lapsed customers were active in the
    previous month but not in the current one.
    """
    return cohorts.compute_growth_accounting(read_star_schema(spark, data_dir).invoices)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat customer's typical purchase interval and flag overdue customers.

    The typical interval is the median gap between purchase days. An order is overdue after twice
    that interval.
    """
    return cohorts.purchase_intervals(read_star_schema(spark, data_dir).invoices)


def revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with its running total and growth rate.

    Growth is relative to the previous month with sales. It is null for the first month and after a
    month with zero revenue.
    """
    return revenue.revenue_trends(read_star_schema(spark, data_dir))


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, invoices and distinct customers by month and country, with all subtotals.

    A null month or country marks a subtotal over that dimension. "Unspecified" has no rows of its
    own but is included in the totals.
    """
    return revenue.revenue_overview(read_star_schema(spark, data_dir))


def month_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date growth, so that a partial month doesn't look like a decline.

    Every month is cut off at the latest sale's day of the month. Growth is reported month over
    month and year over year.
    """
    return revenue.month_to_date_growth(read_star_schema(spark, data_dir))


def rolling_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, rolling revenue and rolling distinct customer counts.

    The trailing windows are 7 and 28 days for revenue, and 28 and 90 days for customers. Days
    without sales are included.
    """
    return revenue.rolling_daily_activity(read_star_schema(spark, data_dir))


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into added products, dropped products, volume and price.

    The volume effect is the change in units at the previous month's mean price. The price effect is
    the residual, so the components sum exactly to the total change.
    """
    return revenue.revenue_growth_bridge(read_star_schema(spark, data_dir))


def double_entry_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from duplicate lines that differ only in their surrogate key.

    Among lines with the same invoice, product, quantity and price, all but one count as duplicates
    and may have been entered twice.
    """
    return revenue.double_entry_revenue(read_star_schema(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cancellations to a table and match each one to its original sale.

    The match is the customer's latest purchase of the product at or before the cancellation. The
    sale columns are null for unmatched cancellations.
    """
    return publish_cancellations(
        read_staging(spark, data_dir), scratch_location(spark, "returns")
    )


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of cancellations, including anonymous sales.

    The star schema contains only sales to known customers, so this reads the staging table to
    cover all revenue.
    """
    return returns.net_revenue_by_month(read_staging(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, cancelled and written off per product.

    The cancellation rate can exceed 100% when the sales predate the staged period, and is null when
    no units were sold.
    """
    return returns.product_return_rates(read_staging(spark, data_dir))
