"""Language identification by the character model with the lowest cross-entropy (bits per character).

A text is rejected if even its lowest cross-entropy is well above what is typical for that language.
The rejection threshold is calibrated on held-out labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    map_from_arrays,
    median,
    pmod,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.llm.batches import sum_segments, rebatch_by_text_size
from tillroll.llm.documents import doc_id, settle, text_key, to_utf8_bytes
from tillroll.llm.kneser_ney import CharacterModel, NGrams

NGRAM_ORDER = "und"  # ISO 639 code for an undetermined language.
ORDER = 4
SAMPLE_CHARS = 1_000_000
FALSE_REJECTION_RATE = 0.005
MAX_LANGUAGES = 1000

# Maximum fraction of a language's texts used for training, so that some are held out for calibration.
_TRAIN_FRACTION = 0.75
# At about this length, sampling noise affects a text's cross-entropy as much as topic and style do.
_SHORT_TEXT_CHARS = 200
# Excess entropy is bucketed to 1/64 bit. The threshold is at least one bit, however small the calibration set.
_EXCESS_ENTROPY_STEPS = 64
_EXCESS_ENTROPY_TOLERANCE = 1.0
_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


@dataclass(frozen=True)
class LanguageModels:
    """Character models sorted by language, their median cross-entropies, and the calibration parameters."""

    order: int
    models: dict[str, CharacterModel]
    usual_bits: dict[str, float]
    max_misfit: float = math.inf
    temperature: float = 1.0


def fit(
    docs: DataFrame,
    order: int = ORDER,
    sample_chars: int = SAMPLE_CHARS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Fit models on the `text` and `lang` columns, skipping rows with a null `lang` or no letters.

    Each language's model is trained on a sample of its distinct texts, up to and including the text that
    reaches `sample_chars` characters. This bounds the size of the models, which every task holds in memory.
    Held-out texts calibrate the threshold, so that at most about `false_rejection_rate` of similar texts
    are rejected.
    """
    sample_key = (pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)).alias("draw")
    labelled_df = docs.select(col("lang").cast("string"), "text", sample_key).filter(
        isnotnull("lang") & _has_letter()
    )
    is_sampled = col("draw") <= _lookup_by_language(
        _compute_sampling_thresholds(labelled_df, sample_chars), col("lang")
    )
    models = LanguageModels(
        order,
        _fit_character_models(labelled_df.filter(is_sampled), order, sample_chars),
        {},
    )
    holdout_df = settle(
        _with_cross_entropies(
            labelled_df.filter(~is_sampled).select("lang", to_utf8_bytes()), models
        )
    )
    return _calibrate(models, holdout_df, false_rejection_rate)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return doc_id, text_key, lang_pred, score (its probability), bits_per_char and rejected for each row.

    Predictions use the full text and nothing else. Ties are broken by language name. A text that is null
    or has no letters is labelled `und` with score 0 and rejected. If no models were trained, all other texts
    are also `und` but are not rejected. Duplicate rows are preserved, and other columns are ignored.
    """
    texts_df = docs.select(
        doc_id(), text_key(), _has_letter().alias("has_letter"), to_utf8_bytes()
    )
    has_prediction = col("has_letter") & lit(bool(models.models))
    is_outlier = coalesce(_excess_entropy(models) > models.max_misfit, lit(False))
    return _with_cross_entropies(texts_df, models).select(
        "doc_id",
        "text_key",
        when(has_prediction, col("best")).otherwise(NGRAM_ORDER).alias("lang_pred"),
        when(has_prediction, _confidence(models.temperature))
        .otherwise(0.0)
        .alias("score"),
        when(has_prediction, col("best_bits")).alias("bits_per_char"),
        (~col("has_letter") | is_outlier).alias("rejected"),
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _lookup_by_language(values: dict[str, float], language: Column) -> Column:
    lookup_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return try_element_at(lookup_map.cast("map<string, double>"), language)


def _compute_sampling_thresholds(
    labelled_df: DataFrame, sample_chars: int
) -> dict[str, float]:
    """Return the maximum `draw` value to sample for each language. At least one text is always sampled."""
    fraction = least(lit(_TRAIN_FRACTION), sample_chars / F.sum(length("text")))
    thresholds = (
        labelled_df.groupBy("lang")
        .agg(greatest(fraction, F.min("draw")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(thresholds)


def _decode_lowercase(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace").lower() for text in texts.to_pylist()]


def _fit_character_models(
    sample_df: DataFrame, order: int, sample_chars: int
) -> dict[str, CharacterModel]:
    def fit_group(group: pa.Table) -> pa.Table:
        model = CharacterModel.estimate(
            NGrams.of(_decode_lowercase(group["text"]), order)
        )
        return pa.table(
            {"lang": group["lang"][:1], "model": [cloudpickle.dumps(model)]}
        )

    cumulative_chars = F.sum(length("text")).over(
        Window.partitionBy("lang").orderBy("draw")
    )
    cumulative_df = sample_df.distinct().withColumn(
        "before", cumulative_chars - length("text")
    )
    train_df = cumulative_df.filter(col("before") < sample_chars).select(
        "lang", to_utf8_bytes()
    )
    rows = (
        train_df.groupBy("lang")
        .applyInArrow(fit_group, "lang string, model binary")
        .collect()
    )
    return {lang: cloudpickle.loads(model) for lang, model in sorted(rows)}


def _with_cross_entropies(texts_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Replace `text` with n_chars, bits (cross-entropy per character for each language), best and best_bits."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ngrams = NGrams.of(_decode_lowercase(batch["text"]), models.order)
            bits = np.empty((len(batch), len(models.models)))
            for lang_idx, model in enumerate(models.models.values()):
                bits[:, lang_idx] = sum_segments(
                    model.bits(ngrams), ngrams.lengths
                ) / np.maximum(ngrams.lengths, 1)
            output_batch = batch.drop_columns("text").append_column(
                "n_chars", pa.array(ngrams.lengths)
            )
            yield output_batch.append_column(
                "bits", pa.array(bits.tolist(), pa.list_(pa.float64()))
            )

    schema = f"{texts_df.drop('text').schema.toNullable().toDDL()}, n_chars long, bits array<double>"
    scored_df = texts_df.mapInArrow(score_batches, schema).withColumn(
        "best_bits", array_min("bits")
    )
    languages = lit(list(models.models)).cast("array<string>")
    return scored_df.withColumn(
        "best", get(languages, array_position("bits", col("best_bits")) - 1)
    )


def _excess_entropy(models: LanguageModels) -> Column:
    """Return bits per character above the best language's median, scaled down for short texts. Null if unknown."""
    excess = col("best_bits") - _lookup_by_language(models.usual_bits, col("best"))
    return excess * sqrt(col("n_chars") / (col("n_chars") + _SHORT_TEXT_CHARS))


def _confidence(temperature: float) -> Column:
    """Return the best language's posterior, temperature-scaled because characters are not independent."""

    def add_odds(acc: Column, bits: Column) -> Column:
        return acc + F.pow(
            2.0, (col("best_bits") - bits) * col("n_chars") / temperature
        )

    return 1 / aggregate("bits", lit(0.0), add_odds)


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    is_correct = col("best") == col("lang")
    median_bits_df = (
        holdout_df.filter(is_correct)
        .groupBy("lang")
        .agg(median(F.round("best_bits", 2)))
    )
    models = replace(models, usual_bits=dict(median_bits_df.collect()))
    if not models.usual_bits:
        return models

    # Conformal quantile: a new text exceeds the value at this rank with probability at most `false_rejection_rate`.
    bucket = ceil(_excess_entropy(models) * _EXCESS_ENTROPY_STEPS).alias("step")
    buckets, counts = np.array(
        sorted(holdout_df.groupBy(bucket).count().dropna().collect())
    ).T
    rank = min(counts.sum(), math.ceil((counts.sum() + 1) * (1 - false_rejection_rate)))
    quantile = buckets[np.searchsorted(np.cumsum(counts), rank)] / _EXCESS_ENTROPY_STEPS

    brier_scores = [
        F.round(avg((_confidence(t) - is_correct.cast("int")) ** 2), 9)
        for t in _TEMPERATURES
    ]
    temperature = _TEMPERATURES[np.argmin(holdout_df.agg(*brier_scores).first())]
    return replace(
        models,
        max_misfit=max(float(quantile), _EXCESS_ENTROPY_TOLERANCE),
        temperature=temperature,
    )
