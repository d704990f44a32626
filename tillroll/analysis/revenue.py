"""Revenue time series analyses.

Unpartitioned windows are only applied after aggregating to daily or monthly grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    dayofmonth,
    grouping,
    isnotnull,
    lag,
    lead,
    least,
    posexplode,
    struct,
    when,
)

from tillroll.analysis.sales import compute_invoice_totals, join_invoices
from tillroll.functions.money import (
    growth_percentage,
    line_amount,
    round_money,
    ratio,
    total,
)
from tillroll.functions.periods import day_index, month_index, month_label
from tillroll.functions.rules import has_known_country
from tillroll.operators.series import fill_gaps
from tillroll.schemas import Star

REVENUE_WINDOW_DAYS = (7, 28)
CUSTOMER_WINDOW_DAYS = (28, 90)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def revenue_trends(star: Star, totals: DataFrame | None = None) -> DataFrame:
    """Compute monthly revenue, its running total, and growth over the previous month with sales.

    Pass `totals` to reuse a precomputed result of `compute_invoice_totals`.
    """
    month_window = Window.orderBy("period")
    revenue = col("revenue")
    return (
        (compute_invoice_totals(star) if totals is None else totals)
        .groupBy(month_index().alias("period"))
        .agg(*_sum_columns("revenue"))
        .withColumns(
            {
                "running": F.sum(revenue).over(month_window),
                "before": lag(revenue).over(month_window),
            }
        )
        .orderBy("period")
        .select(
            month_label("period").alias("month"),
            round_money(revenue).alias("monthly_revenue"),
            round_money(col("running")).alias("running_total"),
            growth_percentage(revenue, col("before")).alias(
                "monthly_growth_percentage"
            ),
        )
    )


def revenue_overview(star: Star) -> DataFrame:
    """Aggregate revenue, invoice counts and customer counts by month and country, with rollups.

    A null month or country marks the total over that dimension. Pre-aggregating each customer to
    one row per month plus one all-months row replaces every distinct count with a plain count.
    """
    sales = compute_invoice_totals(star).withColumn("month", month_index())
    per_customer = sales.groupingSets(
        [["customer_id", "month"], ["customer_id"]], "customer_id", "month"
    )
    aggregates = (
        per_customer.agg(
            *_sum_columns("revenue", "units"), count("*").alias("invoice_count")
        )
        .join(star.customers, "customer_id")
        .groupingSets([["month", "country"], ["month"]], "month", "country")
        .agg(
            *_sum_columns("revenue", "units", "invoice_count"),
            count("*").alias("customer_count"),
            (grouping("country") == 1).alias("all_countries"),
        )
    )
    return aggregates.filter(col("all_countries") | has_known_country()).select(
        when(isnotnull("month"), month_label()).alias("month"),
        "country",
        round_money(col("revenue")).alias("revenue"),
        "units",
        "invoice_count",
        "customer_count",
        ratio(col("revenue"), col("invoice_count")).alias("average_invoice_value"),
    )


def month_to_date_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year growth in month-to-date revenue.

    Every month is cut off at the same day of the month as the latest sale.
    """
    revenue = col("revenue_to_date")

    def compute_growth(months_back: int) -> Column:
        prior_period_window = Window.orderBy("period").rangeBetween(
            -months_back, -months_back
        )
        return growth_percentage(revenue, F.max(revenue).over(prior_period_window))

    day = dayofmonth("sale_date")
    return (
        compute_invoice_totals(star)
        .groupBy(col("invoice_date").cast("date").alias("sale_date"))
        .agg(*_sum_columns("revenue"))
        .withColumn(
            "cutoff_day", dayofmonth(F.max("sale_date").over(Window.partitionBy()))
        )
        .groupBy(month_index("sale_date").alias("period"), "cutoff_day")
        .agg(
            round_money(total(col("revenue"), day <= col("cutoff_day"))).alias(
                "revenue_to_date"
            )
        )
        .select(
            month_label("period").alias("month"),
            "cutoff_day",
            revenue,
            compute_growth(1).alias("month_growth_percentage"),
            compute_growth(12).alias("year_growth_percentage"),
        )
    )


def rolling_daily_activity(star: Star) -> DataFrame:
    """Compute daily revenue, rolling revenue sums and exact rolling distinct customer counts.

    Each purchase emits an entry event (+1) on its day and an exit event (-1) when it leaves the
    window or the customer buys again, whichever is first. The running sum is the distinct count.
    """
    day = col("day")
    purchases = (
        compute_invoice_totals(star)
        .groupBy("customer_id", day_index().alias("day"))
        .agg(*_sum_columns("revenue"))
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy("customer_id").orderBy(day))
        )
    )
    exit_days = [least(day + days, col("next_day")) for days in CUSTOMER_WINDOW_DAYS]
    events = purchases.select(
        "revenue", posexplode(array(day, *exit_days)).alias("event", "day")
    )
    is_entry = col("event") == 0
    daily_changes = events.groupBy("day").agg(
        total(col("revenue"), is_entry).alias("revenue"),
        count_if(is_entry).alias("buyers"),
        *(
            count_if(col("event") == event_index).alias(f"exits_{days}")
            for event_index, days in enumerate(CUSTOMER_WINDOW_DAYS, start=1)
        ),
    )
    day_window = Window.orderBy("day")
    last_sale_day = F.max(when(col("buyers") > 0, day)).over(Window.partitionBy())
    rolling_metrics = fill_gaps(daily_changes, "day").select(
        date_from_unix_date(day).alias("sale_date"),
        round_money(col("revenue")).alias("revenue"),
        *(
            round_money(
                F.sum("revenue").over(day_window.rowsBetween(1 - days, 0))
            ).alias(f"revenue_{days}d")
            for days in REVENUE_WINDOW_DAYS
        ),
        *(
            F.sum(col("buyers") - col(f"exits_{days}"))
            .over(day_window)
            .alias(f"customers_{days}d")
            for days in CUSTOMER_WINDOW_DAYS
        ),
        (day <= last_sale_day).alias("observed"),
    )
    return rolling_metrics.filter("observed").drop("observed")


def revenue_growth_bridge(star: Star) -> DataFrame:
    """Decompose each month's revenue change into added products, dropped products, volume and price."""
    invoice_months = star.invoices.select("invoice_no", month_index().alias("month"))
    product_months = (
        join_invoices(star.invoice_lines.filter(col("quantity") > 0), invoice_months)
        .groupBy("stock_code", "month")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    product_window = Window.partitionBy("stock_code").orderBy("month")
    prior = col("then")
    volume_effect = ratio(
        (col("units") - prior["units"]) * prior["revenue"], prior["units"], decimals=2
    )
    # Group products by the month of their previous sale. Only the most recent group can contain
    # the products that continue from the previous month.
    monthly_totals = (
        product_months.withColumn(
            "then", lag(struct("month", "units", "revenue")).over(product_window)
        )
        .groupBy("month", prior["month"].alias("last_sold"))
        .agg(
            *_sum_columns("revenue"),
            F.sum(prior["revenue"]).alias("earlier"),
            F.sum(volume_effect).alias("volume"),
        )
        .groupBy("month")
        .agg(
            *_sum_columns("revenue"),
            F.max(struct("last_sold", "revenue", "earlier", "volume")).alias("kept"),
        )
        .withColumn(
            "then", lag(struct("month", "revenue")).over(Window.orderBy("month"))
        )
        .filter(prior.isNotNull())
    )

    def get_continuing(measure: str) -> Column:
        return when(
            col("kept.last_sold") == prior["month"], col("kept")[measure]
        ).otherwise(0)

    return monthly_totals.select(
        month_label().alias("month"),
        round_money(col("revenue") - prior["revenue"]).alias("revenue_change"),
        round_money(col("revenue") - get_continuing("revenue")).alias("added_revenue"),
        round_money(prior["revenue"] - get_continuing("earlier")).alias(
            "dropped_revenue"
        ),
        round_money(get_continuing("volume")).alias("volume_effect"),
        round_money(
            get_continuing("revenue")
            - get_continuing("earlier")
            - get_continuing("volume")
        ).alias("price_effect"),
    )


def double_entry_revenue(star: Star) -> DataFrame:
    """Compute monthly revenue from duplicate invoice lines, which differ only in line_id."""
    line_count = col("count")
    duplicate_count = col("count") - 1
    per_invoice = (
        star.invoice_lines.groupBy("invoice_no", "stock_code", "quantity", "unit_price")
        .count()
        .groupBy("invoice_no")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(line_count * line_amount()).alias("revenue"),
            F.sum(duplicate_count).alias("surplus_lines"),
            F.sum(duplicate_count * line_amount()).alias("surplus_revenue"),
        )
    )
    return (
        per_invoice.join(star.invoices, "invoice_no")
        .groupBy(month_index().alias("month"))
        .agg(
            F.sum("line_count").alias("line_count"),
            round_money(F.sum("revenue")).alias("revenue"),
            F.sum("surplus_lines").alias("surplus_lines"),
            round_money(F.sum("surplus_revenue")).alias("surplus_revenue"),
            count_if(col("surplus_lines") > 0).alias("affected_invoices"),
        )
        .withColumn("month", month_label())
    )
