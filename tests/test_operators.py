"""Compare the distributed operators with Spark's single-task window functions or brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, floor, last, lit, row_number

from tests.support import bag, create_df
from tillroll.operators import constraints
from tillroll.operators.asof import asof_join
from tillroll.operators.components import find_linked_groups
from tillroll.operators.cooccurrence import find_frequent_pairs
from tillroll.operators.grid_join import grid_join
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.lookup import fits_broadcast, lookup
from tillroll.operators.mode import mode_per_key
from tillroll.operators.ranking import (
    SLICE,
    range_partition,
    ntile,
    with_row_number,
    with_tiles,
)
from tillroll.operators.series import fill_gaps
from tillroll.operators.sliced_window import (
    lead,
    key_total,
    last_non_null,
    over_slices,
    lag,
    running_sum,
)
from tillroll.session import configured


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge these small inputs into one partition and hide bugs."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def tied(spark):
    rng = random.Random(1)
    rows = [
        (str(n), rng.choice("aaab"), rng.choice([1, 1, 1, 2, 3]), rng.randrange(50))
        for n in range(503)
    ]
    return create_df(
        spark, [*rows, ("lone", "c", 1, 1)], "id string, team string, few int, many int"
    )


def test_ntile_matches_builtin_across_partition_sizes(spark):
    df = create_df(
        spark,
        [(size, n) for size in range(1, 30) for n in range(1, size + 1)],
        "size long, n long",
    )
    window = Window.partitionBy("size").orderBy("n")
    actual = array(*(ntile(df.n, df["size"], num_tiles) for num_tiles in range(1, 8)))
    expected = array(*(F.ntile(num_tiles).over(window) for num_tiles in range(1, 8)))
    assert all(row[0] for row in df.select(actual == expected).collect())


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_with_tiles_matches_window_function(tied, groups):
    measures = {"first": col("few"), "second": -col("many")}
    window = Window.partitionBy(*groups)
    tile_cols = {
        name: F.ntile(5).over(window.orderBy(measure, "id"))
        for name, measure in measures.items()
    }
    assert bag(with_tiles(tied, measures, "id", 5, groups)) == bag(
        tied.withColumns(tile_cols)
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_with_row_number_matches_window_function(tied, groups):
    order_by = [desc("few"), "id"]
    expected_df = tied.withColumn(
        "n", row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert bag(with_row_number(tied, "n", order_by, groups)) == bag(expected_df)


def test_unordered_row_numbers_are_consecutive_and_stable(spark):
    skewed_df = spark.range(0, 900, 1, 7).filter("id < 100 or id > 500")
    numbered_df = with_row_number(skewed_df.select(lit("same")), "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 500))
    assert bag(numbered_df) == bag(numbered_df.repartition(3))


def test_range_partition_splits_skewed_sort_key(tied):
    sizes = [
        row["count"]
        for row in range_partition(tied, ["few", "id"]).groupBy(SLICE).count().collect()
    ]
    assert max(sizes) < 504 / 4


def test_sliced_window_functions_match_builtins(spark):
    rng = random.Random(2)
    df = create_df(
        spark,
        [
            (key, position, rng.randrange(9), rng.choice([None] * 9 + [position]))
            for key in "ab"
            for position in rng.sample(range(400), 90)
        ],
        "key string, at int, value int, sparse int",
    )
    window = Window.partitionBy("key").orderBy("at")
    result_df = over_slices(
        df,
        ["key"],
        floor(col("at") / 10),
        ["at"],
        a=running_sum(col("value")),
        b=key_total(col("value")),
        c=lag(col("value")),
        d=lead(col("value")),
        e=last_non_null(col("sparse")),
    )
    expected_df = df.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        F.lag("value").over(window),
        F.lead("value").over(window),
        last("sparse", True).over(window),
    )
    assert bag(result_df) == bag(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_hot_keys_matches_builtin_join(spark, how):
    # A matched hot key, an unmatched hot key and null keys each account for 20% of the rows.
    join_key = expr(
        "case id % 5 when 0 then 7 when 1 then -1 when 2 then null else id % 400 end"
    )
    df = spark.range(20_000).select(
        join_key.alias("key"), (col("id") % 3).alias("value")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = spark.range(300).selectExpr("id as key", "-id as found")
        assert not fits_broadcast(lookup_df)
        assert bag(lookup(df, lookup_df, ["key"], how)) == bag(
            df.join(lookup_df, "key", how)
        )
    assert fits_broadcast(lookup_df) and not fits_broadcast(spark.range(10**9))


def test_asof_join_matches_across_month_boundaries(spark):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        offsets = (timedelta(days=20 * rng.randrange(40)) for _ in range(count))
        return [
            (rng.choice("aaabcd"), datetime(2023, 1, 1) + offset, rng.randrange(5))
            for offset in offsets
        ]

    probes = generate_rows(120)
    events = [row for row in generate_rows(40) if row[0] != "d"]
    schema = "key string, at timestamp_ntz, detail int"
    expected = [
        (
            *probe,
            max(
                (e[1:] for e in events if e[0] == probe[0] and e[1] <= probe[1]),
                default=None,
            ),
        )
        for probe in probes
    ]
    result_df = asof_join(
        create_df(spark, probes, schema),
        create_df(spark, events, schema),
        ["key"],
        "at",
        "match",
    )
    assert bag(result_df) == bag(expected)


def test_mode_breaks_ties_by_smallest_value_with_nulls_last(spark):
    values = {
        "null wins": [None, None, "A"],
        "tie": ["B", "A"],
        "null ties": [None, "Z"],
        "only null": [None],
        None: ["X"],
    }
    df = create_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value string",
    )
    expected = {"null wins": None, "tie": "A", "null ties": "Z", "only null": None}
    assert dict(mode_per_key(df, "key", "value").collect()) == expected
    non_null_mode_df = mode_per_key(df, "key", "value", null_can_win=False)
    assert dict(non_null_mode_df.collect()) == expected | {"null wins": "A"}


def test_gaps_are_filled_with_zeros(spark):
    series_df = create_df(
        spark, [("a", 1, 5), ("a", 3, 7), ("b", 3, 1)], "key string, day int, value int"
    )
    assert bag(fill_gaps(series_df, "day", ["key"], until=lit(4))) == bag(
        [("a", 1, 5), ("a", 2, 0), ("a", 3, 7), ("a", 4, 0), ("b", 3, 1), ("b", 4, 0)]
    )


def test_key_checks_detect_nulls_and_duplicates(spark):
    df = create_df(
        spark,
        [(key,) for key in (None, -1, 0, 1, 1, 1, 32768, 32769, 10**12, 10**12)],
        "id long",
    )
    assert bag(constraints.find_primary_key_violations(df, ["id"])) == bag(
        [(None, 1), (1, 3), (10**12, 2)]
    )
    assert (
        sum(
            row.row_count
            for row in constraints.count_serial_key_violations(df, "id").collect()
        )
        == 4
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components_handle_long_chains_and_hubs(spark, edges_per_task):
    chain = random.Random(4).sample([f"chain {n}" for n in range(200)], 200)
    rows = [
        (member, f"link {n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"spoke {n}", "hub") for n in range(100)] * 2
    rows += [
        ("alone", None),
        ("apart", None),
        ("", "nul"),
        ("\0", "nul"),
        ("\0x", "own"),
    ]
    expected = [(member, "chain 0", 200) for member in chain]
    expected += [(f"spoke {n}", "spoke 0", 100) for n in range(100)]
    expected += [
        ("alone", "alone", 1),
        ("apart", "apart", 1),
        ("", "", 2),
        ("\0", "", 2),
        ("\0x", "\0x", 1),
    ]
    result_df = find_linked_groups(
        create_df(spark, rows, "member string, link string"),
        "member",
        "link",
        edges_per_task,
    )
    assert bag(result_df) == bag(expected)


def create_basket_items_df(spark, baskets: list[list]):
    rows = [
        (str(basket_id), str(item))
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return create_df(spark, rows, "basket string, item string")


@pytest.mark.parametrize(
    "wide_baskets", [0, 2, 8], ids=["none wide", "few wide", "many wide"]
)
@pytest.mark.parametrize("batch_rows", [1, 50, 10_000])
def test_pair_counts_are_exact_with_wide_baskets(spark, wide_baskets, batch_rows):
    rng = random.Random(5)
    sizes = [rng.randint(1, 6) for _ in range(150)] + [
        rng.randint(7, 30) for _ in range(wide_baskets)
    ]
    baskets = [rng.sample(range(30), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(map(str, basket)), 2)
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = bag(
            find_frequent_pairs(
                create_basket_items_df(spark, baskets), min_count=5, block_items=6
            )
        )
    assert result == bag(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = (
        spark.range(200_000)
        .select(lit("giant"), col("id").cast("string"))
        .toDF("basket", "item")
    )
    basket_items_df = large_basket_df.unionByName(
        create_basket_items_df(spark, [[1, 2]] * 2 + [[3, 4]])
    )
    assert find_frequent_pairs(basket_items_df, min_count=3).collect() == [
        ("1", "2", 3)
    ]


@pytest.mark.parametrize("candidates_per_pass", [10_000, 50])
def test_frequent_itemsets_match_brute_force(spark, candidates_per_pass):
    rng = random.Random(6)
    baskets = [rng.sample(range(11), rng.randint(1, 4)) for _ in range(200)]
    baskets += [[1, 3, 5, 7, 10]] * 12 + [[99]]
    support_counts = defaultdict(int)
    for basket in baskets:
        for size in range(len(basket)):
            for itemset in combinations(sorted(map(str, basket)), size + 1):
                support_counts[itemset] += 1
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = frequent_itemsets(
            create_basket_items_df(spark, baskets), 12, candidates_per_pass
        )
    assert bag(result_df) == bag(
        entry for entry in support_counts.items() if entry[1] >= 12
    )


def test_frequent_fifteen_item_basket_yields_all_subsets(spark):
    itemsets = frequent_itemsets(
        create_basket_items_df(spark, [range(15)] * 3 + [[0, 99]]), 3
    ).collect()
    assert len({tuple(row["items"]) for row in itemsets}) == len(itemsets) == 2**15 - 1
    assert {row.baskets for row in itemsets if row["items"] != ["0"]} == {3}


def test_grid_join_matches_builtin_join(spark):
    left_df = spark.range(300).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 9, 8)) as key", "id as a"
    )
    right_df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 13, 8)) as key", "id as b"
    )
    assert bag(grid_join(left_df, right_df, ["key"], rows_per_cell=7)) == bag(
        left_df.join(right_df, "key")
    )
