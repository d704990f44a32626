"""Backtests checking that the models beat naive baselines on the holdout period without data leakage."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.awkward import write_tables
from tests.support import bag, create_df, run_sql, create_star, get_reference_rows
from tillroll.crosscheck import load_statement
from tillroll.functions.periods import day_index
from tillroll.models import (
    anomalies,
    customer_value,
    forecasts,
    queries,
    recommendations,
)
from tillroll.models.backtest import fit_scale_factors, hold_out
from tillroll.plans.predictions import MODELS, publish_predictions
from tillroll.schemas import Star
from tillroll.sources.store import Release
from tillroll.sources.tables import read_star_schema


def sold_lines(data_dir: str, held_out_days: int) -> pd.DataFrame:
    """Load all sales lines, with `ahead` holding the number of days after the training cutoff."""
    columns, rows = run_sql(
        data_dir,
        f"""SELECT customer_id, stock_code, country, quantity, amount::DOUBLE AS amount, sale_date,
                stock_code IN (SELECT stock_code FROM ({load_statement("real_products")})) AS real,
                sale_date - (SELECT max(invoice_date)::DATE FROM stored_invoices) + {held_out_days} AS ahead
            FROM ({load_statement("sold_lines")}) LEFT JOIN stored_customers USING (customer_id)""",
    )
    return pd.DataFrame(rows, columns=columns)


def recommend_best_sellers(train_lines: pd.DataFrame) -> set[tuple[str, str]]:
    """Pair each customer with the top ten products, by distinct buyers, that they have not purchased."""
    buyer_counts = train_lines.groupby("stock_code").customer_id.nunique()
    ranked_products = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )
    return {
        (customer, code)
        for customer, purchased in train_lines.groupby("customer_id")
        .stock_code.agg(set)
        .items()
        for code in [code for code in ranked_products if code not in purchased][:10]
    }


def get_top_ten(scores: pd.Series) -> list[tuple[str, float]]:
    return sorted(scores.dropna().items(), key=lambda entry: (-entry[1], entry[0]))[:10]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_rfm_clusters_converge_with_lower_inertia_than_spend_quintiles(
    spark, sample_dir
):
    result = queries.rfm_clusters(spark, sample_dir).toPandas()
    features = result[["recency", "invoice_count", "amount_spent"]]
    expected = [
        (row[0], *row[2:5]) for row in get_reference_rows(sample_dir, "rfm_scores")
    ]
    assert bag(result.drop(columns="cluster").itertuples(index=False)) == bag(expected)

    log_features = np.log1p(features.astype(float).clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    nearest_cluster = ((points.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    spend = result.amount_spent.astype(float)

    def compute_inertia(labels: pd.Series) -> float:
        return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert spend.groupby(result.cluster).mean().is_monotonic_increasing
    assert (nearest_cluster == result.cluster).mean() >= 0.98
    assert compute_inertia(result.cluster) <= 0.75 * compute_inertia(
        pd.qcut(spend.rank(method="first"), 5, labels=False)
    )


def test_repeat_purchase_beats_recency_and_base_rate_baselines(spark, sample_dir):
    result = (
        queries.repeat_purchase_model(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    invoices = pd.read_parquet(f"{sample_dir}/stored_invoices.parquet")
    invoice_day = invoices.invoice_date.dt.normalize()
    is_train = invoice_day <= invoice_day.max() - timedelta(days=90)
    last_invoice_day = invoice_day[is_train].groupby(invoices.customer_id).max()
    labels = result.bought_again

    assert list(result.index) == list(last_invoice_day.index)
    assert list(labels) == list(result.index.isin(invoices.customer_id[~is_train]))
    assert compute_roc_auc(result.probability, labels) >= compute_roc_auc(
        last_invoice_day, labels
    )
    assert ((result.probability - labels) ** 2).mean() < 0.9 * labels.var(ddof=0)


def test_spend_forecast_beats_previous_period_baseline(spark, sample_dir):
    forecast_df = queries.customer_spend_forecast(spark, sample_dir)
    result = forecast_df.toPandas().set_index("customer_id").astype(float)
    lines = sold_lines(sample_dir, 90)
    for column, day_range in {
        "actual_spend": (1, 90),
        "previous_spend": (-89, 0),
    }.items():
        expected_spend = (
            lines[lines.ahead.between(*day_range)].groupby("customer_id").amount.sum()
        )
        assert np.allclose(
            result[column], expected_spend.reindex(result.index, fill_value=0)
        )

    rank_correlation = result.rank().corr().actual_spend
    absolute_error = result.sub(result.actual_spend, axis=0).abs().sum()
    assert rank_correlation.predicted_spend >= rank_correlation.previous_spend
    assert absolute_error.predicted_spend < absolute_error.previous_spend


@pytest.mark.parametrize("held_out_days", [28, 175], ids=["spring", "year's end"])
def test_demand_forecast_beats_last_week_and_zero_baselines(
    spark, sample_dir, held_out_days
):
    result = forecasts.product_demand(
        read_star_schema(spark, sample_dir), held_out_days
    ).toPandas()
    lines = sold_lines(sample_dir, held_out_days)
    weekly_units = lines.groupby(["stock_code", (lines.ahead + 6) // 7]).quantity.sum()
    keys = list(zip(result.stock_code, result.week_number))

    def compute_msle(forecast) -> float:
        return ((np.log1p(forecast) - np.log1p(result.actual_units)) ** 2).mean()

    train_products = set(lines.stock_code[lines.ahead <= 0])
    assert bag(keys) == bag(
        (code, week) for code in train_products for week in (1, 2, 3, 4)
    )
    assert list(result.actual_units) == [weekly_units.get(key, 0) for key in keys]
    assert compute_msle(result.forecast_units) < compute_msle(
        [weekly_units.get((code, 0), 0) for code in result.stock_code]
    )
    assert compute_msle(result.forecast_units) < compute_msle(0)


def test_revenue_forecast_beats_last_week_and_zero_baselines(spark, sample_dir):
    result = queries.daily_revenue_forecast(spark, sample_dir).toPandas()
    lines = sold_lines(sample_dir, 28).query("country != 'Unspecified'")
    daily_revenue = lines.groupby(["country", "ahead"]).amount.sum()
    cutoff = lines.sale_date.iloc[0] - timedelta(days=int(lines.ahead.iloc[0]))
    keys = [
        (country, (day - cutoff).days)
        for country, day in zip(result.country, result.sale_date)
    ]
    actual = result.actual_revenue.astype(float)
    last_week_revenue = [
        daily_revenue.get((country, (horizon - 1) % 7 - 6), 0)
        for country, horizon in keys
    ]

    train_countries = set(lines.country[lines.ahead <= 0])
    assert bag(keys) == bag(
        (country, horizon) for country in train_countries for horizon in range(1, 29)
    )
    assert np.allclose(actual, [daily_revenue.get(key, 0) for key in keys])
    absolute_error = (result.forecast_revenue - actual).abs().sum()
    assert absolute_error < min((actual - last_week_revenue).abs().sum(), actual.sum())


def test_recommendations_beat_best_sellers_on_hits_and_coverage(spark, sample_dir):
    result = queries.product_recommendations(spark, sample_dir).toPandas()
    lines = sold_lines(sample_dir, 90).query("real")
    train_lines = lines[lines.ahead <= 0]
    holdout_lines = lines[lines.ahead > 0]
    baseline = recommend_best_sellers(train_lines)
    holdout_pairs = set(zip(holdout_lines.customer_id, holdout_lines.stock_code))

    assert len(set(zip(result.customer_id, result.stock_code)) & holdout_pairs) > len(
        baseline & holdout_pairs
    )
    assert result.stock_code.nunique() >= 4 * len({code for _, code in baseline})


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_lines = sold_lines(data_dir, 90).query("real and ahead <= 0")
    purchased = pd.crosstab(train_lines.customer_id, train_lines.stock_code) > 0
    pairs = set(zip(train_lines.customer_id, train_lines.stock_code))
    purchases_df = create_df(spark, pairs, "customer_id string, stock_code string")
    communities = (
        recommendations.detect_communities(purchases_df, passes=2)
        .toPandas()
        .set_index("customer_id")
    )
    peers = purchased.groupby(communities.community)
    prior = recommendations.PRIOR_CUSTOMERS
    scores = (peers.transform("sum") + prior * purchased.sum() / len(purchased)) / (
        peers.transform("count") + prior
    )
    expected = [
        (customer, rank, code, score)
        for customer, row in scores.mask(purchased).iterrows()
        for rank, (code, score) in enumerate(get_top_ten(row), 1)
    ]
    assert bag(queries.product_recommendations(spark, data_dir)) == bag(expected)


@pytest.mark.parametrize(
    ("model", "days", "columns"),
    [
        (customer_value.repeat_purchase, 90, ["customer_id", "probability"]),
        (customer_value.spend_forecast, 90, ["customer_id", "predicted_spend"]),
        (
            recommendations.recommend,
            90,
            ["customer_id", "offer_rank", "stock_code", "score"],
        ),
        (forecasts.product_demand, 28, ["stock_code", "week_number", "forecast_units"]),
        (forecasts.daily_revenue, 28, ["country", "sale_date", "forecast_revenue"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_dir, model, days, columns
):
    star = read_star_schema(spark, sample_dir)
    is_holdout = day_index() > hold_out(star.invoices, days).cutoff
    max_timestamp = lit(str(star.invoices.agg(F.max("invoice_date")).first()[0])).cast(
        "timestamp_ntz"
    )
    perturbed_invoices_df = star.invoices.withColumns(
        {
            "customer_id": when(is_holdout, "stranger").otherwise(col("customer_id")),
            "invoice_date": when(is_holdout, max_timestamp).otherwise(
                col("invoice_date")
            ),
        }
    )

    def predict(tables: Star) -> pd.DataFrame:
        return (
            model(tables)
            .select(*columns)
            .toPandas()
            .sort_values(columns[:-1], ignore_index=True)
        )

    perturbed_star = Star.of(**star.tables() | {"invoices": perturbed_invoices_df})
    pd.testing.assert_frame_equal(predict(star), predict(perturbed_star), rtol=1e-9)


def test_scorecard_baselines_match_pandas_reference(spark, sample_dir):
    scorecard = queries.model_scorecard(spark, sample_dir).toPandas().set_index("model")
    lines = sold_lines(sample_dir, 90)
    invoices = pd.read_parquet(f"{sample_dir}/stored_invoices.parquet")
    invoice_day = invoices.invoice_date.dt.normalize()
    train_customers = invoices.customer_id[
        invoice_day <= invoice_day.max() - timedelta(days=90)
    ]
    recent = lines[(lines.ahead > -90) & lines.customer_id.isin(train_customers)]
    spend_change = (
        recent.amount.where(recent.ahead > 0, -recent.amount)
        .groupby(recent.customer_id)
        .sum()
    )
    holdout_lines = lines.query("real and ahead > 0")
    hits = recommend_best_sellers(lines.query("real and ahead <= 0")) & set(
        zip(holdout_lines.customer_id, holdout_lines.stock_code)
    )

    assert len(scorecard) == 5 and scorecard.beats_baseline.all()
    assert scorecard.bias.customer_spend < -abs(scorecard.expected_bias.customer_spend)
    assert (scorecard.baseline_error * scorecard.cases).customer_spend == pytest.approx(
        spend_change.abs().sum()
    )
    assert ((1 - scorecard.baseline_error) * scorecard.cases).offers == pytest.approx(
        len(hits)
    )


def test_published_predictions_start_after_latest_invoice(spark, young_dir, tmp_path):
    row_counts = dict(publish_predictions(spark, young_dir, str(tmp_path)).collect())
    revenue_df = Release(spark, tmp_path).read("daily_revenue")
    assert set(row_counts) == set(MODELS) and all(row_counts.values())
    assert revenue_df.columns == [
        "country",
        "sale_date",
        "forecast_revenue",
        "expected_revenue",
    ]
    assert min(row.sale_date for row in revenue_df.collect()) == date(2024, 4, 1)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    start = datetime(2024, 1, 1, 10)
    invoices, lines = [], []
    for invoice_no in range(400):
        customer, week = invoice_no % 20, invoice_no // 20
        hours = 13 if invoice_no == 203 else invoice_no % 3
        invoices.append(
            (
                str(invoice_no),
                start + timedelta(weeks=week, hours=hours),
                f"c{customer}",
            )
        )
        for line_index in range(5):
            code = (
                f"rare{line_index}"
                if invoice_no == 202
                else f"p{customer + line_index}"
            )
            quantity = 900 if invoice_no == 200 else 2 + (week + line_index) % 3
            price = (
                Decimal("0.20")
                if (invoice_no, line_index) == (201, 0)
                else Decimal("2.00")
            )
            lines.append((len(lines), str(invoice_no), code, quantity, price))
    star = create_star(spark, invoices=invoices, invoice_lines=lines)

    ranked = anomalies.unusual_invoices(star).orderBy("anomaly_rank").collect()

    assert [row.anomaly_rank for row in ranked] == list(range(1, 401))
    assert {row.invoice_no: row.main_reason for row in ranked[:4]} == {
        "200": "size",
        "201": "prices",
        "202": "products",
        "203": "timing",
    }


def test_fitted_scale_factor_is_weighted_median_ratio(spark):
    rows = [
        ("a", 1.0, 0.0),
        ("a", 1.0, 90.0),
        ("a", 10.0, 7.0),
        ("a", 0.0, 5.0),
        ("b", 2.0, 0.0),
    ]
    rows += [("large", 3.0, 15.0), ("small", 1000.0, 1.0), ("negative", 1.0, -4.0)]
    train_df = create_df(spark, rows, "group string, estimate double, actual double")
    scales_df = fit_scale_factors(train_df, col("estimate"), col("actual"), ["group"])
    expected = {
        "a": (0.7, 97 / 12),
        "b": (0, 0),
        "large": (5, 5),
        "small": (0.001, 0.001),
        "negative": (0, 0),
    }
    assert {
        group: pytest.approx((*factors,), rel=0.003)
        for group, *factors in scales_df.collect()
    } == expected


def test_revenue_forecast_trains_on_full_history(spark):
    # Revenue grew by 10% each week for a year, and has been flat for the last 36 weeks.
    weeks = range(88)
    star = create_star(
        spark,
        customers=[("7", "Norland")],
        invoices=[
            (str(week), datetime(2022, 1, 3) + timedelta(weeks=week), "7")
            for week in weeks
        ],
        invoice_lines=[
            (week, str(week), "MUG", round(100 * 1.1 ** min(week, 52)), Decimal(1))
            for week in weeks
        ],
    )
    forecast = forecasts.daily_revenue(star, held_out_days=0).toPandas()
    assert forecast.expected_revenue.sum() > 1.05 * forecast.forecast_revenue.sum() > 0


@pytest.mark.parametrize("folder", ["awkward_dir", "young_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.rfm_clusters, "cluster"),
        (queries.repeat_purchase_model, "probability"),
        (queries.customer_spend_forecast, "predicted_spend"),
        (queries.product_recommendations, "score"),
        (queries.product_demand_forecast, "forecast_units"),
        (queries.daily_revenue_forecast, "forecast_revenue"),
        (queries.unusual_invoices, "anomaly_score"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predictions_are_finite_and_non_negative_on_edge_cases(
    spark, request, folder, query, column
):
    values = (
        query(spark, request.getfixturevalue(folder)).toPandas()[column].astype(float)
    )
    assert values.empty == (folder == "empty_dir")
    assert (np.isfinite(values) & (values >= 0)).all()


@pytest.fixture(scope="module")
def young_dir(tmp_path_factory) -> str:
    """Write a cold-start dataset: two similar customers with one day of history, so no training examples."""
    first_date = datetime(2024, 1, 1)
    last_date = datetime(2024, 3, 31)
    return write_tables(
        tmp_path_factory.mktemp("young"),
        {
            "stored_products": [("MUG", None), ("JUG", None)],
            "stored_customers": [("1", "Norland"), ("2", "Norland")],
            "stored_invoices": [
                ("1", first_date, "1"),
                ("2", first_date, "2"),
                ("3", last_date, "2"),
            ],
            "stored_invoice_lines": [
                (1, "1", "MUG", 1, Decimal(1)),
                (2, "2", "JUG", 1, Decimal(1)),
            ],
        },
    )
