"""Four-week forecasts of each product's units and each country's daily revenue.

Both use rolling origins four weeks apart, counted back from the cutoff through the whole history. The
earlier origins, whose outcomes are known by the cutoff, are used for training; origin 0 is the forecast.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from tillroll.analysis.sales import compute_invoice_totals, join_invoices
from tillroll.functions.money import round_money, total
from tillroll.functions.rules import has_known_country
from tillroll.models.backtest import (
    TrainingWindow,
    fit_scale_factors,
    hold_out,
    seasonal_factor,
)
from tillroll.operators.frames import get_shuffle_partitions
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize

HORIZON_WEEKS = 4

# Weekly decay factors for the fast, medium and slow exponential moving averages of demand.
_DECAYS = (0.5, 0.8, 0.95)

# A country's level is the median over this many weeks, which is robust to a single very large order.
_LEVEL_WEEKS = 7
# Prior weight, in invoices, for smoothing a country's weekday pattern towards the global one.
_WEEKDAY_PRIOR = 200


def _expand_by_origin(series: DataFrame) -> DataFrame:
    """Repeat each row for every origin whose history or horizon covers its `weeks_ago`, adding `age` in weeks."""
    max_origin = greatest(col("weeks_ago") + HORIZON_WEEKS, lit(0))
    expanded = series.withColumn(
        "origin", explode(sequence(lit(0), max_origin, lit(HORIZON_WEEKS)))
    )
    return expanded.withColumn("age", col("weeks_ago") - col("origin"))


def _weekly_actuals(value_col: str) -> Column:
    """Sum `value_col` for each week after the origin into an array of (week_number, actual) structs."""
    weeks = range(1, HORIZON_WEEKS + 1)
    sums = (
        total(col(value_col), col("age") == -week).alias("actual") for week in weeks
    )
    return array(
        *(
            struct(lit(week).alias("week_number"), actual)
            for week, actual in zip(weeks, sums)
        )
    )


def product_demand(star: Star, held_out_days: int = 7 * HORIZON_WEEKS) -> DataFrame:
    """Forecast weekly units per product with a pooled regression on exponential moving averages of log units.

    All products share the coefficients, so those with little history benefit from the others' data.
    """
    training_window = hold_out(star.invoices, held_out_days)
    invoice_weeks = star.invoices.select(
        "invoice_no", training_window.weeks_ago().alias("weeks_ago")
    )
    weekly_units = (
        join_invoices(star.invoice_lines.filter(col("quantity") > 0), invoice_weeks)
        .groupBy("stock_code", "weeks_ago")
        .agg(F.sum("quantity").alias("units"))
    )
    age = col("age")
    averages = [
        total(log1p("units") * (1 - decay) * F.pow(decay, age), age >= 0)
        for decay in _DECAYS
    ]
    # Repartition by product before exploding by origin to avoid shuffling the larger table.
    snapshots = materialize(
        _expand_by_origin(
            weekly_units.repartition(
                get_shuffle_partitions(weekly_units.sparkSession), "stock_code"
            )
        )
        .groupBy("stock_code", "origin")
        .agg(
            array(*averages).alias("averages"),
            _weekly_actuals("units").alias("outcomes"),
            F.max(age).alias("age"),
        )
        .filter(age >= 0)
    )
    product_weeks = snapshots.select("*", inline("outcomes")).withColumn(
        "season",
        seasonal_factor(
            star.invoices,
            training_window,
            training_window.origins(HORIZON_WEEKS),
            HORIZON_WEEKS,
        ),
    )
    features = [col("averages")[n] * col("season") for n in range(len(_DECAYS))]
    log_units = _fit_ridge_regression(
        product_weeks.filter("origin > 0"), features, log1p("actual")
    )
    return product_weeks.filter("origin = 0").select(
        "stock_code",
        "week_number",
        col("actual").alias("actual_units"),
        expm1(greatest(log_units, lit(0.0))).alias("forecast_units"),
    )


def _fit_ridge_regression(
    train_df: DataFrame, features: list[Column], target: Column
) -> Column:
    """Return a fitted ridge regression as a column expression, or the feature mean if `train_df` is empty."""
    if train_df.isEmpty():
        return sum(features) / len(features)
    labelled = train_df.select(
        array_to_vector(array(*features)).alias("features"), target.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(labelled)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms) + model.intercept


def daily_revenue(star: Star, held_out_days: int = 7 * HORIZON_WEEKS) -> DataFrame:
    """Forecast daily revenue per known country as weekly level * weekday share * seasonal factor.

    Two scale factors are fitted per country. forecast_revenue minimises absolute error, so it is zero
    every day for a country with sparse sales. expected_revenue is calibrated to the total.
    """
    training_window = hold_out(star.invoices, held_out_days)
    daily_sales = materialize(aggregate_daily_by_country(star, training_window))
    weekly_levels = _compute_weekly_levels(daily_sales).withColumn(
        "season",
        seasonal_factor(
            star.invoices,
            training_window,
            training_window.origins(HORIZON_WEEKS),
            HORIZON_WEEKS,
        ),
    )
    base_estimates = materialize(
        weekly_levels.join(_compute_weekday_shares(daily_sales), "country")
        .withColumn("weeks_ago", col("origin") - col("week_number"))
        .join(daily_sales, ["country", "weeks_ago", "weekday"], "left")
        .select(
            "country",
            "origin",
            (training_window.cutoff - 7 * col("weeks_ago") - 6 + col("weekday"))
            .cast("int")
            .alias("day"),
            round_money(zeroifnull("revenue")).alias("actual_revenue"),
            (col("level") * col("share") * col("season")).alias("estimate"),
        )
    )
    scales = fit_scale_factors(
        base_estimates.filter("origin > 0"),
        col("estimate"),
        col("actual_revenue"),
        ["country"],
    )
    return (
        base_estimates.filter("origin = 0")
        .join(scales, "country", "left")
        .select(
            "country",
            date_from_unix_date("day").alias("sale_date"),
            "actual_revenue",
            (col("estimate") * coalesce("scale", lit(1.0))).alias("forecast_revenue"),
            (col("estimate") * coalesce("mean_scale", lit(1.0))).alias(
                "expected_revenue"
            ),
        )
    )


def aggregate_daily_by_country(
    star: Star, training_window: TrainingWindow
) -> DataFrame:
    """Sum revenue and invoice counts per known country, weeks_ago and weekday.

    Pre-aggregates by customer so that high-volume customers don't skew the join.
    """
    return (
        compute_invoice_totals(star)
        .groupBy(
            "customer_id",
            training_window.weeks_ago().alias("weeks_ago"),
            training_window.weekday().alias("weekday"),
        )
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("invoices"))
        .join(star.customers.filter(has_known_country()), "customer_id")
        .groupBy("country", "weeks_ago", "weekday")
        .agg(F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices"))
    )


def _compute_weekly_levels(daily_sales: DataFrame) -> DataFrame:
    """Compute the median of recent weekly revenue per country, origin and forecast week.

    Weeks before the country's first sale are excluded.
    """
    age = col("age")
    weekly_revenue = array(
        *(total(col("revenue"), age == n).cast("double") for n in range(_LEVEL_WEEKS))
    )
    week_count = least(F.max(age) + 1, lit(_LEVEL_WEEKS)).cast("int")
    median = get(
        sort_array(F.slice(weekly_revenue, lit(1), week_count)),
        (week_count / 2).cast("int"),
    )
    return (
        _expand_by_origin(daily_sales)
        .filter(age >= 0)
        .groupBy("country", "origin")
        .agg(greatest(median, lit(0.0)).alias("level"))
        .withColumn("week_number", explode(lit(list(range(1, HORIZON_WEEKS + 1)))))
    )


def _compute_weekday_shares(daily_sales: DataFrame) -> DataFrame:
    """Compute the smoothed share of each country's invoices that falls on each day of the week."""
    counts = array(*(total(col("invoices"), col("weekday") == n) for n in range(7)))
    global_count = F.sum("invoices").over(Window.partitionBy("weekday"))
    country_window = Window.partitionBy("country")
    smoothed_count = col("invoices") + _WEEKDAY_PRIOR * col("everywhere") / F.sum(
        "everywhere"
    ).over(country_window)
    share = smoothed_count / (F.sum("invoices").over(country_window) + _WEEKDAY_PRIOR)
    return (
        daily_sales.filter(col("weeks_ago") >= 0)
        .groupBy("country")
        .agg(counts.alias("counts"))
        .select("country", posexplode("counts").alias("weekday", "invoices"))
        .withColumn("everywhere", global_count)
        .select("country", "weekday", share.alias("share"))
    )
