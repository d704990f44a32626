"""Loaders for the corpus tables in a data directory and for the tokenizer vocabulary.

The tables are documents (doc_id, text, lang, source, n_chars), pages (page_id, url, html), benchmark
(item_id, text) and labels (doc_id, quality). They may have additional columns.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.bpe import Vocabulary
from tillroll.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
