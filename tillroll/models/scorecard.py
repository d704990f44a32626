"""Evaluation of each model against a simple baseline on the holdout period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.analysis.sales import join_invoices
from tillroll.functions.periods import day_index
from tillroll.models import customer_value, forecasts, recommendations
from tillroll.models.backtest import hold_out
from tillroll.operators.frames import union_all
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize


def build_scorecard(star: Star) -> DataFrame:
    """Return one row per model with the number of `cases`, its mean error and that of its `baseline`.

    Every measure is an error, so lower is better. Errors are null when there are no cases. For a
    forecast, `bias` is the fraction by which it exceeds the actual total, and `expected_bias` is the same
    for its expected values.
    """
    backtests = (
        _evaluate_repeat_purchase,
        _evaluate_customer_spend,
        _evaluate_offers,
        _evaluate_product_demand,
        _evaluate_daily_revenue,
    )
    # Materialize the results sequentially, so only one model's plans and broadcasts are held at a time.
    results = [materialize(backtest(star)) for backtest in backtests]
    return union_all(results).withColumn(
        "beats_baseline", col("model_error") < col("baseline_error")
    )


def _summarize_errors(
    predictions: DataFrame,
    model: str,
    measure: str,
    baseline: str,
    model_error: Column,
    baseline_error: Column,
    bias: Column | None = None,
    expected_bias: Column | None = None,
) -> DataFrame:
    return predictions.select(
        lit(model).alias("model"),
        lit(measure).alias("measure"),
        lit(baseline).alias("baseline"),
        count(model_error).alias("cases"),
        avg(model_error.cast("double")).alias("model_error"),
        avg(baseline_error.cast("double")).alias("baseline_error"),
        lit(bias).cast("double").alias("bias"),
        lit(expected_bias).cast("double").alias("expected_bias"),
    )


def _bias(forecast_col: str, actual_col: str) -> Column:
    return try_divide(F.sum(forecast_col), F.sum(col(actual_col).cast("double"))) - 1


def _evaluate_repeat_purchase(star: Star) -> DataFrame:
    predictions = customer_value.repeat_purchase(star)
    label = col("bought_again").cast("double")
    return _summarize_errors(
        predictions.withColumn("share", predictions.agg(avg(label)).scalar()),
        model="repeat_purchase",
        measure="squared error",
        baseline="the true share of returning customers for everyone",
        model_error=(col("probability") - label) ** 2,
        baseline_error=(col("share") - label) ** 2,
        bias=_bias("probability", "bought_again"),
    )


def _evaluate_customer_spend(star: Star) -> DataFrame:
    return _summarize_errors(
        customer_value.spend_forecast(star),
        model="customer_spend",
        measure="absolute error",
        baseline="the spend of the 90 days before",
        model_error=F.abs(col("predicted_spend") - col("actual_spend")),
        baseline_error=F.abs(col("previous_spend") - col("actual_spend")),
        bias=_bias("predicted_spend", "actual_spend"),
        expected_bias=_bias("expected_spend", "actual_spend"),
    )


def _evaluate_offers(star: Star) -> DataFrame:
    cutoff = hold_out(star.invoices, customer_value.HORIZON_DAYS).cutoff
    train_df = materialize(recommendations.get_purchases(star, day_index() <= cutoff))
    holdout_df = recommendations.get_purchases(star, day_index() > cutoff).withColumn(
        "taken", lit(True)
    )
    model_offers = recommendations.recommend_by_community(train_df).withColumn(
        "learned", lit(True)
    )
    baseline_offers = recommendations.recommend_best_sellers(train_df).withColumn(
        "learned", lit(False)
    )
    offers = model_offers.drop("score").unionByName(baseline_offers)
    return _summarize_errors(
        offers.join(holdout_df.hint("merge"), ["customer_id", "stock_code"], "left"),
        model="offers",
        measure="share of offers not taken",
        baseline="the best sellers that the customer lacks",
        model_error=when(col("learned"), isnull("taken")),
        baseline_error=when(~col("learned"), isnull("taken")),
    )


def _evaluate_product_demand(star: Star) -> DataFrame:
    training_window = hold_out(star.invoices, 7 * forecasts.HORIZON_WEEKS)
    invoices = star.invoices.filter(training_window.weeks_ago() == 0).select(
        "invoice_no"
    )
    last_week = (
        join_invoices(star.invoice_lines.filter(col("quantity") > 0), invoices)
        .groupBy("stock_code")
        .agg(F.sum("quantity").alias("last_units"))
    )
    log_actual = log1p("actual_units")
    return _summarize_errors(
        forecasts.product_demand(star).join(last_week, "stock_code", "left"),
        model="product_demand",
        measure="squared error of log units",
        baseline="the units of the last known week",
        model_error=(log1p("forecast_units") - log_actual) ** 2,
        baseline_error=(log1p(zeroifnull("last_units")) - log_actual) ** 2,
        bias=_bias("forecast_units", "actual_units"),
    )


def _evaluate_daily_revenue(star: Star) -> DataFrame:
    training_window = hold_out(star.invoices, 7 * forecasts.HORIZON_WEEKS)
    last_week = forecasts.aggregate_daily_by_country(star, training_window).filter(
        col("weeks_ago") == 0
    )
    predictions = forecasts.daily_revenue(star).withColumn(
        "weekday", training_window.weekday("sale_date")
    )
    return _summarize_errors(
        predictions.join(last_week, ["country", "weekday"], "left"),
        model="daily_revenue",
        measure="absolute error",
        baseline="the same weekday of the last known week",
        model_error=F.abs(col("forecast_revenue") - col("actual_revenue")),
        baseline_error=F.abs(zeroifnull("revenue") - col("actual_revenue")),
        bias=_bias("forecast_revenue", "actual_revenue"),
        expected_bias=_bias("expected_revenue", "actual_revenue"),
    )
