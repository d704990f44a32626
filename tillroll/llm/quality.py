"""Quality filters with thresholds calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

Each rule sets an upper threshold on one text metric. Each stratum, such as a language, scales all thresholds
by a single leniency factor from a fixed grid, so its labelled holdout tests the rules jointly. A leniency is
certified if the exact binomial upper bound on its false rejection rate is within the target.

The significance level is split across strata (Bonferroni correction). Within a stratum, rejections increase
monotonically as leniency decreases, so the grid forms a fixed-sequence test and needs no further correction.
The guarantee thus holds for all certified leniencies simultaneously, and the one that misclassifies the
fewest labelled texts can be selected.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tillroll.llm import binomial
from tillroll.llm.batches import WHITE_SPACE, rebatch_by_text_size
from tillroll.llm.documents import doc_id, text_key, to_utf8_bytes
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_REJECTION_RATE = 0.05
ERROR = 0.05

# Rule name -> (numerator column, denominator column, threshold at a leniency of 1).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.25),
    "non_letters": ("n_non_letters", "word_chars", 0.2),
    "word_length": ("word_chars", "n_words", 10.0),
}
# Grid step s corresponds to a leniency of 2 ** (s / 8), ranging from 0.25 to 16.
_STEPS_PER_DOUBLING = 8
_STRICTEST = -16
_MILDEST = 32

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NON_LETTERS = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha())
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's doc_id, text_key, stratum and the counts used by the rules, computed on the full text.

    Words are split on ASCII whitespace; a null text has none. word_chars counts their code points.
    n_lines counts non-blank lines, and n_dup_lines those that duplicate an earlier line. n_repeat_words
    counts words covered by a repeated trigram. Symbol, capital and non-letter counts are ASCII-only.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            result = batch.drop_columns("text")
            for name, values in zip(
                _COUNT_COLUMNS,
                zip(*map(_compute_text_counts, batch["text"].to_pylist())),
            ):
                result = result.append_column(name, pa.array(values, pa.int64()))
            yield result

    texts = docs.select(
        doc_id(),
        text_key(),
        col(stratum_col).cast("string").alias("stratum"),
        to_utf8_bytes(),
    )
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return texts.mapInArrow(
        compute_batch_metrics,
        f"doc_id long, text_key long, stratum string, {counts_schema}",
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text) - count_bytes(WHITE_SPACE + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
        len(lines),
        count_bytes(_CAPITALS),
        count_bytes(_NON_LETTERS),
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    alpha: float = ERROR,
) -> DataFrame:
    """Select a leniency per stratum using `labels` (doc_id, quality), where 1 is good and 0 is bad.

    With probability at least 1 - `alpha`, no stratum's rules reject more than `false_rejection_rate` of its
    good texts that pass the base rules. Returns stratum, leniency, n_good, good_rejected, bad_kept and
    rejection_bound for the strata whose holdout is large enough to certify that bound.

    Duplicate texts count once. Null labels are ignored, and a text with conflicting labels counts as good.
    """
    doc_labels = labels.select(
        doc_id(), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    )
    labelled = lookup(metrics.filter(~_fails_base_rules()), doc_labels, ["doc_id"])
    texts = labelled.groupBy(
        "stratum", "text_key", _required_leniency_step().alias("step")
    ).agg(F.max("good").alias("good"))
    step_counts = materialize(
        texts.groupBy("stratum", "step").agg(
            count_if("good").alias("good"), count("*").alias("texts")
        )
    )
    strata = step_counts.select("stratum").distinct()
    alpha_per_stratum = alpha / max(1, strata.count())

    @arrow_udf("double")
    def compute_upper_bound(events: pa.Array, trials: pa.Array) -> pa.Array:
        pairs = list(zip(events.to_pylist(), trials.to_pylist()))
        bounds = {
            pair: binomial.upper_confidence_bound(*pair, alpha_per_stratum)
            for pair in set(pairs)
        }
        return pa.array([bounds[pair] for pair in pairs], pa.float64())

    grid = strata.withColumn("step", explode(sequence(lit(_STRICTEST), lit(_MILDEST))))
    steps = step_counts.unionByName(grid, allowMissingColumns=True).fillna(0)
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy("step")
    candidates = steps.select(
        "stratum",
        "step",
        F.sum("good").over(stratum_window).alias("n_good"),
        (
            F.sum("good").over(stratum_window) - F.sum("good").over(cumulative_window)
        ).alias("good_rejected"),
        F.sum(col("texts") - col("good")).over(cumulative_window).alias("bad_kept"),
    ).withColumn("rejection_bound", compute_upper_bound("good_rejected", "n_good"))
    certified = candidates.filter(
        (col("step") <= _MILDEST) & (col("rejection_bound") <= false_rejection_rate)
    )
    rank_window = stratum_window.orderBy(
        col("good_rejected") + col("bad_kept"), F.abs("step"), desc("step")
    )
    best_steps = certified.withColumn("place", row_number().over(rank_window)).filter(
        col("place") == 1
    )
    leniency = F.pow(2.0, col("step") / _STEPS_PER_DOUBLING).alias("leniency")
    return materialize(
        best_steps.select(
            "stratum",
            leniency,
            "n_good",
            "good_rejected",
            "bad_kept",
            "rejection_bound",
        )
    )


def evaluate_rules(metrics: DataFrame, leniencies: DataFrame) -> DataFrame:
    """Add the base_failed, broken_rules and kept columns. Strata without a leniency use only the base rules."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("stratum").alias("key")
    joined = lookup(
        metrics.select("*", join_key),
        leniencies.select(join_key, "leniency"),
        ["key"],
        "left",
    )
    max_step = F.round(log2("leniency") * _STEPS_PER_DOUBLING)
    failed_rules = array_compact(
        array(*(when(_min_leniency_step(name) > max_step, name) for name in RULES))
    )
    return joined.select(
        *metrics.columns,
        _fails_base_rules().alias("base_failed"),
        failed_rules.alias("broken_rules"),
        (~_fails_base_rules() & (size(failed_rules) == 0)).alias("kept"),
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    alpha: float = ERROR,
) -> DataFrame:
    """Compute metrics, calibrate thresholds and evaluate the rules, returning one result per input row.

    Null and empty texts fail the base rules, null is its own stratum, and thresholds are inclusive.
    Rows with null or duplicate ids are evaluated independently, and other columns are ignored.
    """
    metrics = materialize(compute_metrics(docs, stratum_col))
    return evaluate_rules(
        metrics, calibrate(metrics, labels, false_rejection_rate, alpha)
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _min_leniency_step(name: str) -> Column:
    """Return the strictest grid step at which a text passes the named rule."""
    numerator, denominator, threshold = RULES[name]
    log2_ratio = log2(try_divide(numerator, denominator) / threshold)
    return greatest(ceil(log2_ratio * _STEPS_PER_DOUBLING), lit(_STRICTEST))


def _required_leniency_step() -> Column:
    return least(greatest(*map(_min_leniency_step, RULES)), lit(_MILDEST + 1))
