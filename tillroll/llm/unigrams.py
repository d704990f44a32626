"""A unigram model with additive smoothing, used as a baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, log10

from tillroll.llm.batches import lower_ascii, split_words
from tillroll.llm.unit_costs import UnitModel, count_units

# This byte never occurs in valid UTF-8, so the end-of-text token cannot collide with a word.
_END_TOKEN = b"\xff"


def train(docs: DataFrame, smoothing: float = 0.5) -> tuple[UnitModel, int]:
    """Train a unigram model on all texts and return it with the total token count.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    `smoothing` is added to the count of each distinct token and of a single out-of-vocabulary token.
    """
    counts = count_units(docs, _tokenize, "binary")
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    def score_tokens(tokens: DataFrame) -> DataFrame:
        probability = (coalesce("count", lit(0)) + smoothing) / (
            n_tokens + smoothing * (vocab_size + 1)
        )
        joined = tokens.join(counts, "unit", "left")
        return joined.select(
            "unit",
            log10(probability).alias("log10_chance"),
            isnotnull("count").alias("known"),
        )

    return UnitModel(_tokenize, counts, score_tokens), n_tokens


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    end_token = pa.scalar(_END_TOKEN, texts.type)
    separator = pa.scalar(b" ", texts.type)
    return split_words(
        lower_ascii(pc.binary_join_element_wise(texts, end_token, separator))
    )
