"""Convert raw documents to training tokens. Run as `python corpus_pipeline.py DATA OUTPUT` or with spark-submit.

Each stage's output is materialized as Parquet and read back by the next stage, so losing an executor
recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import stages
from tillroll.llm.inputs import read_table
from tillroll.session import build_session
from tillroll.sources.scratch import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokens of the retained documents."""
    docs_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
