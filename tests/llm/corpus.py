"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en".split(),
    "south": "ción ña do ra ue ll os as ci ga ja mi".split(),
    "west": "eau oi é è ou ai que ment tre elle ç ier".split(),
}

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = (
    "row doc_rank text_key count variant cut runs fingerprint copy row_hash draw best rejected lines digest "
    "stratum n_words key host path verdict sha1 original unit kept score"
).split()


def generate_text(num_words: int, seed: object, language: str = "north") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows(
    long_text_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, blanks, duplicate texts and IDs, unusual characters and one long text."""
    duplicate_text = generate_text(60, "repeated")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (None, None),
        (None, duplicate_text),
        (None, generate_text(60, "no id")),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text(70, "shared id")),
        (-5, "ÀB Àb\u00a0c\u2028İ ΟΔΟΣ \x00 e\u0301 👩‍👩‍👧 中文\x1c字 \x85 ﬁ"),
        (2**62, "One"),
        (9005, generate_text(long_text_words, "long")),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text, ...) rows, plus columns that collide with the operators' column names."""
    return with_conflicting_columns(
        create_df(
            spark,
            rows,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
        )
    )


def write_corpus(
    spark: SparkSession, output_dir: Path, **rows_by_table: Iterable[tuple]
) -> str:
    """Write every corpus table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        create_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
