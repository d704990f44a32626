"""Readers for the input tables, using their declared schemas.

A data directory stores each table as `<name>.parquet`, either a file or a directory:
raw_transactions, export_files, transaction_feed, and the star schema as stored_products,
stored_customers, stored_invoices and stored_invoice_lines. A location where jobs have published
the staging table or star schema can be used in place of a data directory.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tillroll.schemas import (
    EXPORT_ARCHIVE,
    FEED,
    STAGING,
    STAGING_TABLE,
    STAR_TABLES,
    Star,
    require_schema,
)
from tillroll.sources.scratch import scratch_location
from tillroll.sources.store import Release, publishing


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def staging_path(spark: SparkSession, data_dir: str) -> str:
    """Return the staging location for a data directory, in the form the batch jobs expect."""
    return (
        data_dir
        if Release(spark, data_dir).number
        else table_path(data_dir, STAGING_TABLE)
    )


def _read_table(
    release: Release, name: str, file_name: str, schema: StructType
) -> DataFrame:
    if name in release:
        return release.read(name)
    return release.spark.read.schema(schema).parquet(
        table_path(str(release.root), file_name)
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staging: one row of raw strings per invoice line. Any value may be null or unparseable."""
    return _read_table(Release(spark, data_dir), STAGING_TABLE, STAGING_TABLE, STAGING)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the at-least-once feed of staging rows. Rows with the same record_id are duplicates."""
    return spark.read.schema(FEED).parquet(table_path(data_dir, "transaction_feed"))


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export archive: one row per CSV export, with its file name and full content."""
    return spark.read.schema(EXPORT_ARCHIVE).parquet(
        table_path(data_dir, "export_files")
    )


def read_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Read the stored star schema. At a published location, all tables come from the same release."""
    release = Release(spark, data_dir)
    return Star(
        lambda name: _read_table(
            release, name, f"stored_{name}", STAR_TABLES[name].schema
        )
    )


def publish_scratch_copy(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Copy stored star tables to a scratch location that jobs can modify, and return its path."""
    star = read_star_schema(spark, data_dir)
    location = scratch_location(spark, "star")
    with publishing(spark, location) as draft:
        draft.replace_all({name: star.table(name) for name in names})
    return location


def resolve_staging_paths(spark: SparkSession, location: str) -> list[str]:
    """Return the staging paths published by the loader, or `location` itself if it has no release."""
    release = Release(spark, location)
    return release.folders(STAGING_TABLE) if release.number else [location]


def open_staging(spark: SparkSession, location: str) -> DataFrame:
    """Read staging from a published release or plain Parquet, and validate its schema."""
    return read_staging_paths(spark, resolve_staging_paths(spark, location))


def read_staging_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read staging from the paths returned by `resolve_staging_paths` and validate its schema."""
    try:
        df = spark.read.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # A load that accepts no records writes no files to infer the schema from.
        df = spark.read.schema(STAGING).parquet(*paths)
    return require_schema(STAGING_TABLE, df, STAGING)


def open_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records from Parquet and validate their schema."""
    return require_schema("feed", spark.read.parquet(path), FEED)


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the metadata of the files under `paths` to detect changes. File contents are not read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(digest)).first()[0] or "empty"


def fingerprint_star(release: Release) -> str:
    """Return a hash that detects changes to the star tables, whether published or plain Parquet."""
    if not release.number:
        return fingerprint_files(
            release.spark,
            *(table_path(str(release.root), f"stored_{name}") for name in STAR_TABLES),
        )
    paths = (
        path.removeprefix(str(release.root))
        for name in STAR_TABLES
        for path in release.folders(name)
    )
    return hashlib.sha256(" ".join(paths).encode()).hexdigest()[:16]


def _read_validated_star(read_fn: Callable[[str], DataFrame]) -> Star:
    tables = {
        name: require_schema(name, read_fn(name), spec.schema)
        for name, spec in STAR_TABLES.items()
    }
    return Star.of(**tables)


def read_release_star(release: Release) -> Star:
    """Read the star tables from a release or draft and validate their schemas."""
    return _read_validated_star(release.read)


def open_star(spark: SparkSession, location: str) -> Star:
    """Read the star tables from a migration's release or a data directory, validating their schemas."""
    release = Release(spark, location)
    if release.number:
        return read_release_star(release)
    return _read_validated_star(
        lambda name: spark.read.parquet(table_path(location, f"stored_{name}"))
    )
