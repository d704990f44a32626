"""Customer acquisition, retention and churn. All invoices are included, even those without lines.

Invoices are first reduced to one row per customer and month or day, so the data held per customer
is bounded by the number of periods, regardless of invoice count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    lag,
    lit,
    median,
    when,
)

from tillroll.analysis.sales import compute_invoice_totals, get_latest_period
from tillroll.functions.money import round_money, ratio, total
from tillroll.functions.periods import day_index, month_index, month_label
from tillroll.operators.series import fill_gaps
from tillroll.schemas import Star

RETENTION_MONTHS = 12

# An order is overdue after this multiple of the customer's median purchase interval.
OVERDUE_INTERVAL_MULTIPLIER = 2


def get_active_months(invoices: DataFrame) -> DataFrame:
    """Return each customer with the set of `months` in which they have an invoice."""
    return invoices.groupBy("customer_id").agg(
        collect_set(month_index()).alias("months")
    )


def count_retention_cells(
    customers: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count `get_active_months` rows per cohort and month_number. A weight of -1 retracts a row."""
    customer_months = customers.withColumn("cohort", array_min("months")).withColumn(
        "month", explode("months")
    )
    return (
        customer_months.withColumn("month_number", col("month") - col("cohort"))
        .filter(col("month_number") <= RETENTION_MONTHS)
        .groupBy("cohort", "month_number")
        .agg(F.sum(lit(1) if weight is None else weight).alias("returning_customers"))
    )


def compute_retention_rates(cells: DataFrame) -> DataFrame:
    """Compute retention rates from cohort-month counts, truncated to whole percentages."""
    cohort_size = first("returning_customers").over(
        Window.partitionBy("cohort").orderBy("month_number")
    )
    rate = expr("100 * returning_customers div customer_count").cast("decimal(5,2)")
    return cells.withColumn("customer_count", cohort_size).select(
        month_label("cohort").alias("cohort"),
        "customer_count",
        "month_number",
        "returning_customers",
        rate.alias("retention_rate_percentage"),
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute the percentage of each month's new customers who buy in each subsequent month."""
    return compute_retention_rates(count_retention_cells(get_active_months(invoices)))


def build_retention_matrix(invoices: DataFrame) -> DataFrame:
    """Pivot retention to one row per cohort and one column per month offset, for a heat map.

    Months with no returning customers are 0. Months after the latest invoice are null.
    """
    month_numbers = range(1, RETENTION_MONTHS + 1)
    cells = count_retention_cells(get_active_months(invoices))
    returning_counts = (
        total(col("returning_customers"), col("month_number") == month_number).alias(
            f"month_{month_number}"
        )
        for month_number in (0, *month_numbers)
    )

    def build_rate_column(month_number: int) -> Column:
        whole_percent = expr(f"100 * month_{month_number} div month_0").cast("int")
        return when(col("age") >= month_number, whole_percent).alias(
            f"month_{month_number}"
        )

    return (
        cells.groupBy("cohort")
        .agg(*returning_counts)
        .withColumn("age", get_latest_period(invoices, month_index()) - col("cohort"))
        .orderBy("cohort")
        .select(
            month_label("cohort").alias("cohort"),
            col("month_0").alias("customer_count"),
            *map(build_rate_column, month_numbers),
        )
    )


def cohort_lifetime_revenue(star: Star) -> DataFrame:
    """Compute each cohort's monthly revenue and its running total, overall and per acquired customer."""
    cohort_months = (
        compute_invoice_totals(star, how="left")
        .groupBy("customer_id", month_index().alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(total(col("revenue")).alias("revenue"), count("*").alias("active"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    filled_months = fill_gaps(
        cohort_months,
        "month",
        ["cohort"],
        until=get_latest_period(star.invoices, month_index()),
    )
    return filled_months.withColumns(
        {
            "acquired": first("active").over(cohort_window),
            "cumulative": F.sum("revenue").over(cohort_window),
        }
    ).select(
        month_label("cohort").alias("cohort"),
        (col("month") - col("cohort")).alias("month_number"),
        col("acquired").alias("customer_count"),
        round_money(col("revenue")).alias("revenue"),
        round_money(col("cumulative")).alias("cumulative_revenue"),
        ratio(col("cumulative"), col("acquired")).alias("cumulative_per_customer"),
    )


def compute_growth_accounting(invoices: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    months_since_active = col("away")
    previous_active_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = (
        invoices.select("customer_id", month_index().alias("month"))
        .distinct()
        .withColumn("away", col("month") - previous_active_month)
        .groupBy("month")
        .agg(
            count("*").alias("active_customers"),
            count_if(months_since_active.isNull()).alias("new_customers"),
            count_if(months_since_active == 1).alias("retained_customers"),
            count_if(months_since_active > 1).alias("reactivated_customers"),
        )
    )
    previous_active_count = lag("active_customers", default=0).over(
        Window.orderBy("month")
    )
    return (
        fill_gaps(monthly_counts, "month")
        .withColumn(
            "lapsed_customers", previous_active_count - col("retained_customers")
        )
        .withColumn("month", month_label())
    )


def purchase_intervals(invoices: DataFrame) -> DataFrame:
    """Compute each repeat customer's median days between orders and flag overdue customers."""
    gap_days = col("day") - lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        invoices.select("customer_id", day_index().alias("day"))
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
        .filter(col("purchase_days") > 1)
        .withColumn(
            "days_since_last",
            get_latest_period(invoices, day_index()) - col("last_day"),
        )
        .withColumn(
            "overdue",
            col("days_since_last")
            > OVERDUE_INTERVAL_MULTIPLIER * col("median_gap_days"),
        )
        .drop("last_day")
    )
