"""Test column expressions against hand-computed values. The malformed inputs are synthetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import col

from tests.support import create_df
from tillroll.functions.money import growth_percentage, ratio
from tillroll.functions.parsing import (
    as_price,
    as_quantity,
    as_stored_price,
    as_timestamp,
)
from tillroll.functions.periods import hour_start, month_index, month_label, month_name
from tillroll.functions.text import fold


def apply_column_function(spark, column_fn, values) -> dict:
    df = create_df(spark, [(text,) for text in values], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_quantity_parsing(spark):
    valid = {
        "4": 4,
        " 4 ": 4,
        "+6": 6,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        "2.5",
        "4.",
        "1,200",
        "6 pcs",
        "+-6",
        "\t4",
        "4\n",
        "٣",
        "1e2",
        "2147483648",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, as_quantity, expected) == expected


def test_price_parsing(spark):
    valid = {
        "3": "3",
        " 2.5 ": "2.5",
        ".5": "0.5",
        "+5.": "5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "10.199999999999999": "10.2",
        "25E-3": "0.025",
        "1e-999999999": "0",
        "0e999": "0",
        "0" * 60 + "1." + "0" * 60: "1",
    }
    invalid = [None, "", ".", "3,75", "£2.5", "NaN", "Infinity", "1.5\n", "٣"]
    invalid += ["1d", "1e", "1e12", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_column_function(spark, as_price, expected) == expected


def test_stored_prices_round_half_away_from_zero(spark):
    expected = {
        "0.001": Decimal("0.00"),
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
    }
    assert (
        apply_column_function(
            spark, lambda text: as_stored_price(as_price(text)), expected
        )
        == expected
    )


def test_timestamp_parsing(spark):
    valid = {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        None,
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00Z",
        "13/03/2024 07:37",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_column_function(spark, as_timestamp, expected) == expected


def test_fold_normalises_only_ascii_letters_and_spaces(spark):
    expected = {
        "  red   mug ": "RED MUG",
        "straße é": "STRAßE é",
        "a\t\tb ": "A\t\tB ",
        " ": "",
        None: None,
    }
    assert apply_column_function(spark, fold, expected) == expected


def test_ratio_is_exact(spark):
    rng = random.Random(3)
    pairs = [
        (
            Decimal(rng.randint(-(10**20), 10**20)).scaleb(-6),
            Decimal(rng.randint(-999, 999)),
        )
        for _ in range(200)
    ]
    edge_cases = [(49999996, 10**10), (1, 200), (-1, 200), (1, -200), (1, 0)]
    pairs += [(Decimal(a), Decimal(b)) for a, b in edge_cases]
    df = create_df(spark, pairs, "a decimal(38,6), b decimal(38,2)")
    decimal_context = Context(prec=60)
    assert [row[0] for row in df.select(ratio(df.a, df.b)).collect()] == [
        (
            decimal_context.divide(a, b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if b
            else None
        )
        for a, b in pairs
    ]


def test_growth_is_null_when_previous_value_is_zero_or_null(spark):
    df = create_df(spark, [(150, 100), (10, 0), (10, None)], "now int, before int")
    growth_df = df.select(growth_percentage(df.now, df.before))
    assert [row[0] for row in growth_df.collect()] == [50, None, None]


def test_periods_ignore_the_session_time_zone(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2021, 12, 31, 23, 59, 59),
        datetime(987, 1, 1),
    ]
    df = create_df(
        spark, [(timestamp,) for timestamp in timestamps], "invoice_date timestamp_ntz"
    )
    with_month_df = df.withColumn("month", month_index())
    result_df = with_month_df.select(
        hour_start("invoice_date"), month_label(), month_name()
    )
    assert result_df.collect() == [
        (datetime(2023, 3, 12, 2), "2023-03", "March"),
        (datetime(2021, 12, 31, 23), "2021-12", "December"),
        (datetime(987, 1, 1), "0987-01", "January"),
    ]
