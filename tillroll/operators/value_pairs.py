"""Exact value co-occurrence counts for every pair of columns in a table.

Grouping on the raw strings would hash and shuffle each value once for every other column. Instead,
values are dictionary-encoded first, and all later shuffles carry packed integer arrays:

1. Materialize each batch as a dictionary of distinct values plus each row's index into it.
2. Group by column and hash bucket to give each value a code within its bucket. Null has code 0.
3. Group by batch to count the value pairs for each pair of columns.
4. Group by column pair and the sum of both buckets to merge the counts, which cover both directions.
5. Group by column and bucket to keep each value's maximum count with every other column.

Hashes only select the bucket, so distinct values never share an ID. The number of buckets scales with
the table, and a hot value's pairs are spread across all of them, so group sizes stay bounded.
"""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target batch size in bytes.
BATCH_BYTES = 32 << 20
# Number of input rows per hash bucket.
ROWS_PER_BUCKET = 1_000_000

# A packed pair holds the left value's ID in its high bits and the right value's code in this many low bits.
_PLACE_BITS = 24
_PAIR_COUNT = np.dtype([("pair", "<i8"), ("count", "<u4")])
_KEY_COUNT = np.dtype([("place", "<u4"), ("dependent", "<u2"), ("count", "<i8")])


def count_value_pair_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and mode frequencies for each non-null value of each column.

    `determinant` is the column index, `key` the value's ID and `key_rows` its row count. `commonest` holds,
    for each column, the count of its most frequent value among those rows. Values are cast to strings and
    compared bytewise. In the dependent column, null counts as a regular value.
    """
    stages = _PairCountStages(
        len(columns), df.count() // ROWS_PER_BUCKET + 1, BATCH_BYTES
    )
    num_partitions = max(
        stages.buckets, df.sparkSession.sparkContext.defaultParallelism
    )

    def map_groups(
        stage_df: DataFrame,
        keys: list[str],
        fn: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            stage_df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .applyInArrow(lambda group: fn(group), schema)
        )

    batch_schema = "batch string, column long, bucket long, packed binary"
    binary_df = df.select(
        *(col(name).cast("string").cast("binary") for name in columns)
    )
    # Materialize so that task retries cannot change the batch boundaries.
    batches = materialize(
        binary_df.mapInArrow(
            stages.index_batches, f"{batch_schema}, values array<binary>"
        )
    )
    codes = map_groups(
        batches.where("bucket >= 0"),
        ["column", "bucket"],
        stages.place_values,
        batch_schema,
    )
    encoded = codes.unionByName(batches.where("bucket < 0").drop("values"))
    pairs = map_groups(
        encoded,
        ["batch"],
        stages.count_pairs,
        "i long, j long, bucket long, packed binary",
    )
    key_counts = map_groups(
        pairs,
        ["i", "j", "bucket"],
        stages.add_counts,
        "column long, bucket long, packed binary",
    )
    result_schema = "determinant long, key long, key_rows long, commonest array<long>"
    return map_groups(
        key_counts, ["column", "bucket"], stages.keep_largest, result_schema
    )


@dataclass(frozen=True)
class _PairCountStages:
    """Executor-side functions for each stage. A value's ID is `code * buckets + bucket`."""

    columns: int
    buckets: int
    batch_bytes: int

    def index_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Dictionary-encode each batch and column into distinct `values` per bucket, with row indices in bucket -1."""
        for table in _rebatch(batches, self.batch_bytes):
            batch_id, parts = uuid.uuid4().hex, []
            for column, raw_values in enumerate(table.columns):
                encoded = raw_values.combine_chunks().dictionary_encode(
                    null_encoding="encode"
                )
                hashes = pd.util.hash_array(
                    np.asarray(encoded.dictionary.fill_null(b"")), categorize=False
                )
                order, offsets, keys = _group_by_bucket(
                    hashes % self.buckets, batch=batch_id, column=column
                )
                values = pa.ListArray.from_arrays(
                    offsets, encoded.dictionary.take(order)
                )
                indices = (
                    np.argsort(order)
                    .astype("<u4")[encoded.indices.to_numpy()]
                    .tobytes()
                )
                parts.append(
                    pa.table(
                        {
                            "batch": [batch_id],
                            "column": [column],
                            "bucket": [-1],
                            "packed": [indices],
                        }
                    )
                )
                parts.append(keys.append_column("values", values))
            yield from pa.concat_tables(parts, promote_options="default").to_batches()

    def place_values(self, group: pa.Table) -> pa.Table:
        values = pa.concat_arrays(
            [pa.nulls(1, pa.binary()), *pc.list_flatten(group["values"]).chunks]
        )
        codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()[1:]
        if codes.max() >> _PLACE_BITS:
            raise OverflowError("a bucket holds more values than can be numbered")
        offsets = np.append(0, np.cumsum(pc.list_value_length(group["values"])))
        return group.select(["batch", "column", "bucket"]).append_column(
            "packed", _pack(codes.astype("<u4"), offsets)
        )

    def count_pairs(self, group: pa.Table) -> pa.Table:
        codes, buckets, parts = [], [], []
        for column in range(self.columns):
            column_rows = group.filter(pc.equal(group["column"], column)).sort_by(
                "bucket"
            )
            indices = _unpack(column_rows[:1], "<u4")
            bucket_rows = column_rows[1:]
            sizes = pc.binary_length(bucket_rows["packed"]).to_numpy() // 4
            codes.append(_unpack(bucket_rows, "<u4")[indices])
            buckets.append(np.repeat(bucket_rows["bucket"].to_numpy(), sizes)[indices])
        for i, j in combinations(range(self.columns), 2):
            left_ids = codes[i].astype(np.int64) * self.buckets + buckets[i]
            order, offsets, keys = _group_by_bucket(
                (buckets[i] + buckets[j]) % self.buckets, i=i, j=j
            )
            pairs = (left_ids << _PLACE_BITS | codes[j])[order]
            for bucket_pairs in np.split(pairs, offsets[1:-1]):
                bucket_pairs.sort()
            is_run_start = np.diff(pairs, prepend=-1, append=-1) != 0
            is_run_start[offsets] = True
            run_starts = np.flatnonzero(is_run_start)
            pair_counts = np.rec.fromarrays(
                [pairs[run_starts[:-1]], np.diff(run_starts)], _PAIR_COUNT
            )
            parts.append(
                keys.append_column(
                    "packed", _pack(pair_counts, np.searchsorted(run_starts, offsets))
                )
            )
        return pa.concat_tables(parts)

    def add_counts(self, group: pa.Table) -> pa.Table:
        """Merge the group's pair counts and emit each value's maximum count and partial row count.

        Most pairs occur only once. They are excluded from the maximum, which is always at least 1.
        Row counts are summed only from pairs with the last other column, and are stored with the
        value's own column index as the dependent.
        """
        i, j, bucket = (group[name][0].as_py() for name in ("i", "j", "bucket"))
        pair_counts = _unpack(group, _PAIR_COUNT)
        last_column = self.columns - 1
        parts = []
        pairs, counts = _reduce_by_key(
            np.add, pair_counts["pair"], pair_counts["count"].astype(np.int64)
        )
        left_ids = pairs >> _PLACE_BITS
        right_ids = (pairs - (left_ids << _PLACE_BITS)) * self.buckets + (
            bucket - left_ids
        ) % self.buckets
        for column, other_column, value_ids in ((i, j, left_ids), (j, i, right_ids)):
            aggregates = {
                other_column: _reduce_by_key(
                    np.maximum, value_ids[counts > 1], counts[counts > 1]
                )
            }
            if other_column == (
                last_column - 1 if column == last_column else last_column
            ):
                aggregates[column] = _reduce_by_key(np.add, value_ids, counts)
            for dependent, (unique_ids, row_counts) in aggregates.items():
                order, offsets, keys = _group_by_bucket(
                    unique_ids % self.buckets, column=column
                )
                fields = [
                    unique_ids[order] // self.buckets,
                    np.full(len(order), dependent),
                    row_counts[order],
                ]
                parts.append(
                    keys.append_column(
                        "packed", _pack(np.rec.fromarrays(fields, _KEY_COUNT), offsets)
                    )
                )
        return pa.concat_tables(parts)

    def keep_largest(self, group: pa.Table) -> pa.Table:
        column = group["column"][0].as_py()
        bucket = group["bucket"][0].as_py()
        key_counts = _unpack(group, _KEY_COUNT)
        codes, dependents, counts = (
            key_counts[name].astype(np.int64) for name in _KEY_COUNT.names
        )
        max_counts = np.ones((codes.max() + 1, self.columns), np.int64)
        is_row_count = dependents == column
        key_rows = np.zeros(len(max_counts), np.int64)
        np.maximum.at(max_counts.ravel(), codes * self.columns + dependents, counts)
        np.add.at(key_rows, codes[is_row_count], counts[is_row_count])
        max_counts[:, column] = key_rows
        return pa.table(
            {
                "determinant": np.full(len(max_counts) - 1, column),
                "key": np.arange(1, len(max_counts)) * self.buckets + bucket,
                "key_rows": key_rows[1:],
                "commonest": pa.ListArray.from_arrays(
                    np.arange(len(max_counts)) * self.columns, max_counts[1:].ravel()
                ),
            }
        )


def _rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately `target_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_by_bucket(
    buckets: np.ndarray, **labels: int | str
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the indices that sort items by bucket, the bucket offsets, and a row of `labels` per non-empty bucket."""
    downcast = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    sizes = np.bincount(downcast)
    non_empty = np.flatnonzero(sizes)
    keys = pa.table(
        {
            **{
                name: pa.repeat(label, len(non_empty)) for name, label in labels.items()
            },
            "bucket": non_empty,
        }
    )
    return (
        np.argsort(downcast, kind="stable"),
        np.append(0, np.cumsum(sizes[non_empty])),
        keys,
    )


def _reduce_by_key(
    reducer: np.ufunc, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts aggregated with `reducer`."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[run_starts], reducer.reduceat(counts[order], run_starts)


def _pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize `items` into a binary array, with one element per range between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack(table: pa.Table, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(table["packed"].to_numpy()), dtype)
