"""Detect invoices that deviate from their customer's usual ordering behaviour and rank them for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    col,
    count,
    desc,
    greatest,
    hour,
    lag,
    lit,
    log,
    minute,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from tillroll.analysis.prices import compute_median_prices
from tillroll.analysis.sales import join_invoices
from tillroll.functions.money import line_amount, round_money
from tillroll.functions.periods import day_index
from tillroll.operators.lookup import lookup
from tillroll.operators.ranking import with_row_number
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize

# Invoice signals, grouped by the aspect they are reported under.
ASPECTS = {
    "size": ("value", "units", "lines"),
    "prices": ("mispricing",),
    "products": ("novelty",),
    "timing": ("hour", "pause"),
}

# Prior weights, in invoices, for shrinking each customer's mean and variance toward the global values.
_MEAN_PRIOR, _VARIANCE_PRIOR = 2, 10
# Prevents a near-constant signal from turning a small difference into a huge score.
_MIN_VARIANCE = 0.01

_SIGNALS = [signal for signals in ASPECTS.values() for signal in signals]


def unusual_invoices(star: Star) -> DataFrame:
    """Rank every invoice that has lines by how much it deviates from its customer's other invoices.

    An aspect's score is the largest absolute z-score among its signals, and anomaly_score is the L2 norm
    of the four aspect scores. Customers with few invoices are scored mostly against the global baseline.
    """
    scores = {aspect: col(f"{aspect}_score") for aspect in ASPECTS}
    named_scores = (
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    )
    scored = _compute_aspect_scores(materialize(_compute_signals(star))).withColumns(
        {
            "anomaly_score": F.round(
                sqrt(sum(score**2 for score in scores.values())), 6
            ),
            "main_reason": greatest(*named_scores)["name"],
        }
    )
    return with_row_number(
        scored, "anomaly_rank", [desc("anomaly_score"), "invoice_no"]
    )


def _compute_aspect_scores(invoices: DataFrame) -> DataFrame:
    """Compute each customer's baseline from their invoice signals and score each invoice against it."""
    customer_moments = materialize(
        invoices.groupBy("customer_id").agg(*map(_moments, _SIGNALS))
    )
    priors = invoices.agg(
        *(array(avg(name), var_pop(name)).alias(name) for name in _SIGNALS)
    ).first()
    z_scores = {
        name: _leave_one_out_z_score(name, *(moment or 0.0 for moment in priors[name]))
        for name in _SIGNALS
    }
    return lookup(invoices, customer_moments, ["customer_id"]).select(
        "invoice_no",
        "customer_id",
        "invoice_date",
        "revenue",
        *(
            array_max(array(*(z_scores[name] for name in signals))).alias(
                f"{aspect}_score"
            )
            for aspect, signals in ASPECTS.items()
        ),
    )


def _compute_signals(star: Star) -> DataFrame:
    """Compute each invoice's signals. Sizes are log-scaled, using asinh where they can be zero or negative."""
    lines = star.invoice_lines
    price = col("unit_price")
    medians = materialize(
        compute_median_prices(lines.filter(price > 0)).drop("line_count")
    )
    price_deviation = F.abs(
        log(greatest(price.cast("double"), lit(0.01)) / col("median_price"))
    )
    invoice_stats = (
        lookup(lines, medians, ["stock_code"], "left")
        .groupBy("invoice_no")
        .agg(
            round_money(F.sum(line_amount())).alias("revenue"),
            F.sum("quantity").alias("quantity"),
            count("*").alias("line_count"),
            F.max(price_deviation).alias("off_median"),
        )
    )
    invoices = star.invoices.withColumn("day", day_index())
    return (
        lookup(
            invoices,
            materialize(_compute_purchase_gaps(invoices)),
            ["customer_id", "day"],
        )
        .join(invoice_stats, "invoice_no")
        .join(_count_one_off_lines(star), "invoice_no", "left")
        .select(
            *star.invoices.columns,
            "revenue",
            asinh("revenue").alias("value"),
            asinh("quantity").alias("units"),
            log("line_count").alias("lines"),
            zeroifnull("off_median").alias("mispricing"),
            (zeroifnull("one_off_lines") / (col("line_count") + 1)).alias("novelty"),
            (hour("invoice_date") + minute("invoice_date") / 60).alias("hour"),
            "pause",
        )
    )


def _compute_purchase_gaps(invoices: DataFrame) -> DataFrame:
    """Compute the log of the days since the previous purchase day, per customer and purchase day."""
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        invoices.select("customer_id", "day")
        .distinct()
        .withColumn("pause", log(col("day") - previous_day))
    )


def _count_one_off_lines(star: Star) -> DataFrame:
    """Count the lines per invoice whose product appears on none of the customer's other invoices."""
    return (
        join_invoices(
            star.invoice_lines, star.invoices.select("invoice_no", "customer_id")
        )
        .groupBy("customer_id", "stock_code")
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.max("invoice_no").alias("last"),
            count("*").alias("lines"),
        )
        .filter(col("invoice_no") == col("last"))
        .groupBy("invoice_no")
        .agg(F.sum("lines").alias("one_off_lines"))
    )


def _moments(name: str) -> Column:
    """Return an aggregate expression for a signal's count, sum and sum of squares."""
    return array(count(name), F.sum(name), F.sum(col(name) ** 2)).alias(
        f"{name}_moments"
    )


def _leave_one_out_z_score(
    name: str, global_mean: float, global_variance: float
) -> Column:
    """Compute the absolute z-score against the customer's other invoices, so an outlier cannot skew its baseline."""
    value = col(name)
    moments = col(f"{name}_moments")
    other_count = moments[0] - 1
    other_sum = moments[1] - value
    other_sum_squares = moments[2] - value**2
    mean = (other_sum + _MEAN_PRIOR * global_mean) / (other_count + _MEAN_PRIOR)
    sum_squared_deviations = (
        other_sum_squares - 2 * mean * other_sum + other_count * mean**2
    )
    variance = (sum_squared_deviations + _VARIANCE_PRIOR * global_variance) / (
        other_count + _VARIANCE_PRIOR
    )
    return zeroifnull(F.abs(value - mean) / sqrt(variance + _MIN_VARIANCE))
