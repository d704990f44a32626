"""Sketch estimates must match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit, to_timestamp_ntz

from tests.support import DEFAULT_STAGING_ROW, bag, run_sql, get_reference_rows
from tillroll.crosscheck import load_statement
from tillroll.sketches import distinct, frequent, merging, quantiles, queries


def query_staging_rows(data_dir: str, columns: str, where: str = "true") -> list[tuple]:
    sql = f"SELECT {columns} FROM ({load_statement('typed_staging')}) WHERE live AND {where}"
    return run_sql(data_dir, sql)[1]


def test_distinct_counts_with_subtotals(spark, data_dir):
    groups = defaultdict(list)
    columns = "strftime(ts, '%Y-%m'), country, customer_id, invoice_no"
    for month, country, *keys in query_staging_rows(
        data_dir, columns, "ts IS NOT NULL AND country IS NOT NULL"
    ):
        for group in ((month, country), (month, None), (None, country), (None, None)):
            groups[group].append(keys)
    result = queries.approx_distinct_customers(spark, data_dir).collect()
    assert bag(row[:3] for row in result) == bag(
        (*group, len(rows)) for group, rows in groups.items()
    )
    for row in result:
        exact_counts = [len(set(values) - {None}) for values in zip(*groups[row[:2]])]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.03)


def test_month_overlap(spark, data_dir):
    customers_by_month = defaultdict(set)
    for _, invoice_date, customer, *_ in get_reference_rows(data_dir, "dated_invoices"):
        customers_by_month[f"{invoice_date:%Y-%m}"].add(customer)
    pairs = combinations(sorted(customers_by_month), 2)
    expected = [
        (
            a,
            b,
            len(customers_by_month[a]),
            len(customers_by_month[a] & customers_by_month[b]),
        )
        for a, b in pairs
    ]
    assert bag(queries.approx_month_overlap(spark, data_dir)) == bag(expected)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices_by_country = defaultdict(list)
    where = "customer_id IS NOT NULL AND price > 0 ORDER BY 2"
    for country, price in query_staging_rows(data_dir, "country, price", where):
        prices_by_country[country].append(price)
    result = queries.approx_price_quantiles(spark, data_dir).collect()
    assert bag(row[:2] for row in result) == bag(
        (country, len(prices)) for country, prices in prices_by_country.items()
    )
    for row in result:
        prices = prices_by_country[row.country]
        for name, quantile in quantiles.PRICE_QUANTILES.items():
            assert row[name] in prices
            lower_rank = bisect_left(prices, row[name])
            upper_rank = bisect_right(prices, row[name])
            assert (
                lower_rank / len(prices) - 0.002
                <= quantile
                <= upper_rank / len(prices) + 0.002
            )


def test_rfm_scores_preserve_ties_and_approximate_quintiles(spark, data_dir):
    result = queries.approx_rfm_scores(spark, data_dir).collect()
    exact_rows = get_reference_rows(data_dir, "rfm_scores")
    assert bag(row[:4] for row in result) == bag(
        (row[0], *row[2:5]) for row in exact_rows
    )
    for col_index in (1, 2, 3):
        values = sorted(row[col_index] for row in result)
        scores = sorted({(row[col_index], row[col_index + 3]) for row in result})
        assert len(scores) == len(set(values))
        assert [score for _, score in scores] == sorted(score for _, score in scores)
        for value, score in scores:
            assert bisect_left(values, value) / len(values) <= score / 5 + 0.002
            assert bisect_right(values, value) / len(values) >= (score - 1) / 5 - 0.002


def test_frequent_keys(spark, data_dir):
    rows = query_staging_rows(data_dir, ", ".join(frequent.KEY_COLUMNS))
    exact_counts = Counter(
        key
        for row in rows
        for key in zip(frequent.KEY_COLUMNS, row)
        if key[1] is not None
    )
    estimates = {
        row[:2]: row.estimated_rows
        for row in queries.approx_frequent_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0025 * len(rows) and abs(
            estimate - exact_counts[key]
        ) <= 0.0005 * len(rows)


@pytest.mark.parametrize("tasks_per_bundle", [2, merging.TASKS_PER_BUNDLE])
def test_error_bounds_hold_beyond_sketch_capacity(spark, monkeypatch, tasks_per_bundle):
    monkeypatch.setattr(merging, "TASKS_PER_BUNDLE", tasks_per_bundle)
    num_rows = 600_000
    invoice_no = col("id").cast("string")
    staging_df = spark.range(0, num_rows, 1, 8).withColumns(
        {
            **{name: lit(value) for name, value in DEFAULT_STAGING_ROW.items()},
            "invoice_no": invoice_no,
            "stock_code": expr(
                "case when id % 200 = 0 then 'in' when id % 500 = 1 then 'out' else string(id) end"
            ),
            "customer_id": expr("string(id % 400000)"),
            "invoice_date": expr(
                "if(id < 300000, '2024-01-01 10:00:00', '2024-03-01 10:00:00')"
            ),
            "unit_price": expr("string(id + 1)"),
        }
    )
    totals = (
        distinct.estimate_subtotals(distinct.build_month_country_sketches(staging_df))
        .filter("month is null")
        .first()
    )
    assert totals[3:] == pytest.approx((400_000, num_rows), rel=0.03)
    invoices_df = staging_df.withColumn(
        "invoice_date", to_timestamp_ntz("invoice_date")
    )
    overlap = distinct.estimate_month_overlap(invoices_df).first()
    jan_customers, mar_customers = (
        {n % 400_000 for n in ids} for ids in (range(300_000), range(300_000, num_rows))
    )
    assert overlap[2:] == pytest.approx(
        (len(jan_customers), len(jan_customers & mar_customers)), abs=6000
    )
    assert list(
        map(float, quantiles.estimate_price_quantiles(staging_df).first()[2:])
    ) == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=0.002 * num_rows
    )
    assert frequent.find_frequent_keys(staging_df).collect() == [
        ("stock_code", "in", pytest.approx(3000, abs=300))
    ]
