"""Count the units of a corpus, such as words or byte n-grams, and sum their costs (log probabilities) per document.

The count table grows with the corpus, so it is never loaded into a task. Instead, tasks hold the costs of a
bounded number of the most frequent units, which scores most of each text map-side and keeps the hot keys
out of the shuffle. The remaining units are joined with their costs, so every unit is scored exactly.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from tillroll.llm.batches import lengths_to_offsets, sum_segments, rebatch_by_text_size
from tillroll.llm.documents import doc_id, settle, to_utf8_bytes
from tillroll.operators.lookup import lookup

MAX_COMMON_UNITS = 400_000

_BATCH_BYTES = 2 << 20
_MAX_BUFFERED_COUNTS = 1 << 20

# Maps a batch of texts to their flattened units, in order, and the unit count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class UnitModel:
    """A model in which a text's log probability is the sum of its units' log probabilities.

    `counts` holds the training units as (unit, count). `price` takes distinct values in a `unit` column,
    which may be out of vocabulary, and returns (unit, log10_chance, known).
    """

    split: Splitter
    counts: DataFrame
    price: Callable[[DataFrame], DataFrame]


def count_units(docs: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Return a materialized (unit, count) table over all texts. Each task pre-aggregates before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("unit", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["unit", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            units, _ = split(batch["text"])
            buffer.append(pa.table(pc.value_counts(units).flatten(), ["unit", "count"]))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial = docs.select(to_utf8_bytes()).mapInArrow(
        count_partition, f"unit {unit_type}, count long"
    )
    return settle(partial.groupBy("unit").agg(F.sum("count").alias("count")))


def score(
    docs: DataFrame,
    models: Mapping[str, UnitModel],
    max_common_units: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Return each row's doc_id and, under each model's name, a struct of n_units, n_known and log10_chance.

    Texts are read once for all models. Null text is treated as empty, and texts are never truncated.
    Rows with null or duplicate ids are scored independently, and other columns are ignored.
    `max_common_units` limits the units a task holds in memory per model; it affects speed, not results.
    """
    scorers = {
        name: (model.split, _get_common_unit_costs(model, max_common_units))
        for name, model in models.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            sums = {
                name: _sum_common_costs(*split(batch["text"]), costs)
                for name, (split, costs) in scorers.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    fields = [
        f"`{name}` struct<n_units long, n_known long, log10_chance double, "
        f"rare array<{model.counts.schema['unit'].dataType.simpleString()}>>"
        for name, model in models.items()
    ]
    partial = docs.select(doc_id(), to_utf8_bytes()).mapInArrow(
        score_partition, ", ".join(["doc_id long", *fields])
    )
    # Materialize the row ids before using them, so a task retry cannot change them.
    scored = partial = settle(
        partial.withColumn("row_number", monotonically_increasing_id())
    )
    for name, model in models.items():
        rare_sums = _sum_rare_costs(
            partial.select("row_number", explode(col(name)["rare"]).alias("unit")),
            model,
        )
        sums = [
            (col(name)[field] + coalesce(field, lit(0))).alias(field)
            for field in rare_sums.columns[1:]
        ]
        totals = struct(col(name)["n_units"].alias("n_units"), *sums)
        scored = (
            scored.join(rare_sums, "row_number", "left")
            .withColumn(name, totals)
            .drop(*rare_sums.columns[1:])
        )
    return scored.select("doc_id", *models)


def _get_common_unit_costs(model: UnitModel, max_common_units: int) -> pa.Table:
    """Collect the costs of frequent units, using the lowest count threshold that keeps at most `max_common_units`."""
    bucket = floor(16 * log2("count"))
    bucket_sizes = model.counts.groupBy(bucket).count().collect()
    min_bucket, cumulative_size = float("inf"), 0
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        cumulative_size += size
        if cumulative_size <= max_common_units:
            min_bucket = bucket_id
    return (
        model.price(model.counts.filter(bucket >= min_bucket).select("unit"))
        .toArrow()
        .combine_chunks()
    )


def _sum_common_costs(
    units: pa.Array, lengths: np.ndarray, costs: pa.Table
) -> pa.StructArray:
    indices = pc.index_in(units, costs["unit"]).fill_null(len(costs)).to_numpy()
    is_rare = indices == len(costs)

    def sum_by_document(column: str) -> np.ndarray:
        return sum_segments(np.pad(costs[column].to_numpy(), (0, 1))[indices], lengths)

    rare_offsets = lengths_to_offsets(sum_segments(is_rare, lengths).astype(np.int64))
    columns = {
        "n_units": lengths,
        "n_known": sum_by_document("known").astype(np.int64),
        "log10_chance": sum_by_document("log10_chance"),
        "rare": pa.ListArray.from_arrays(rare_offsets, units.filter(is_rare)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _sum_rare_costs(occurrences: DataFrame, model: UnitModel) -> DataFrame:
    costs = settle(model.price(occurrences.select("unit").distinct()))
    sums = count_if("known").alias("n_known"), F.sum("log10_chance").alias(
        "log10_chance"
    )
    return settle(lookup(occurrences, costs, ["unit"]).groupBy("row_number").agg(*sums))
