"""Read a folder of spreadsheet exports into staging rows, validating each record."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    sha2,
    substring,
    when,
)

from tillroll.operators.lookup import lookup, prefilter_by_keys
from tillroll.schemas import STAGING_COLUMNS
from tillroll.sources.csv_records import (
    file_name,
    read_large_file_records,
    read_small_file_records,
)
from tillroll.sources.files import SharedPath, escape_pattern
from tillroll.sources.workbooks import parse_workbooks

# Tokens that spreadsheets and DataFrame libraries write for missing values, besides the empty string.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Files up to this size are read whole; larger ones are split across tasks.
MAX_SMALL_FILE_BYTES = 16 * 2**20

MISSING_HEADER = "missing_header"
BAD_HEADER = "header_field_count"
BAD_RECORD = "record_field_count"
HIDDEN_NAME = "hidden_file_name"
SKIPPED_SHEET = "skipped_sheet"

# Spark's readers ignore files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# A lookup table inside the export folder that maps stored file names to their original names (true_name).
_ORIGINAL_NAMES = "_true_names"
_NAME_MAPPING_SCHEMA = "file_name string, true_name string"


class ExportFolder:
    """Reader for a folder's top-level CSV and .xlsx files. Columns are mapped by position, not by header."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int = MAX_SMALL_FILE_BYTES,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._whole_file_bytes = whole_file_bytes

    def passed_over(self, names: Iterable[str]) -> list[str]:
        """Return the empty or hidden files in `names`. Spark skips them, but the load log must include them."""
        sizes = {name: (self._folder / name).file_size() for name in names}
        return [
            name
            for name, size in sizes.items()
            if size == 0 or size and name.startswith(_HIDDEN_PREFIXES)
        ]

    def unseen_names(self) -> DataFrame:
        """Return the file_name of each folder entry that Spark's readers skip, except the name mapping table."""
        names = pa.array(
            (name for name in self._folder.names() if name != _ORIGINAL_NAMES),
            pa.string(),
        )
        readable = (
            self._spark.read.format("binaryFile")
            .load(str(self._folder))
            .select(file_name().alias("file_name"))
        )
        all_entries = self._spark.createDataFrame(pa.table({"file_name": names}))
        num_partitions = self._spark.sparkContext.defaultParallelism
        return all_entries.join(
            readable.coalesce(num_partitions).hint("merge"), "file_name", "left_anti"
        )

    def with_true_names(self, rows: DataFrame) -> DataFrame:
        """Restore the original file_name for files that `unpack_archive` renamed."""
        mapping_path = self._folder / _ORIGINAL_NAMES
        if not mapping_path.exists():
            return rows
        name_mapping = self._spark.read.schema(_NAME_MAPPING_SCHEMA).parquet(
            f"{mapping_path}/pairs"
        )
        joined = lookup(
            rows,
            prefilter_by_keys(name_mapping, rows, ["file_name"]),
            ["file_name"],
            "left",
        )
        return joined.withColumn(
            "file_name", coalesce("true_name", "file_name")
        ).select(*rows.columns)

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named files (all files by default), returning one row per header or record.

        Rejected rows have the rejection reason in `reason` and their raw text in `record`. Valid
        records have their values in the staging columns.
        """
        expected_field_count = len(STAGING_COLUMNS)
        is_hidden = substring("file_name", 1, 1).isin(*_HIDDEN_PREFIXES)
        reason = (
            when(isnotnull("skipped_sheet"), SKIPPED_SHEET)
            .when(
                isnull("header_fields"),
                when(is_hidden, HIDDEN_NAME).otherwise(MISSING_HEADER),
            )
            .when(col("header_fields") != expected_field_count, BAD_HEADER)
            .when(array_size("fields") != expected_field_count, BAD_RECORD)
        )
        null_tokens = [lit(token) for token in ("", *MISSING_VALUE_TOKENS)]
        fields = {name: get("fields", i) for i, name in enumerate(STAGING_COLUMNS)}
        values = [
            when(~field.isin(null_tokens), field).alias(name)
            for name, field in fields.items()
        ]
        return self._records(names).select(
            "file_name",
            "is_header",
            reason.alias("reason"),
            when(reason.isNotNull(), col("record")).alias("record"),
            *values,
        )

    def _records(self, names: Sequence[str] | None) -> DataFrame:
        """Dispatch files to readers by type and size. Large-file and workbook scans are planned only if needed."""
        all_names = self._folder.names() if names is None else names
        visible = {name for name in all_names if not name.startswith(_HIDDEN_PREFIXES)}
        paths = [str(self._folder)]
        if names is not None:
            paths = [
                f"{self._folder}/{escape_pattern(name)}" for name in sorted(visible)
            ]
        is_workbook = file_name().ilike("%.xlsx")
        is_large = ~is_workbook & (col("_metadata.file_size") > self._whole_file_bytes)
        files = self._spark.read.format("binaryFile").load(paths)
        file_count, large_file_count, workbook_count = (
            files.select(is_large.alias("large"), is_workbook.alias("workbook"))
            .agg(count("*"), count_if("large"), count_if("workbook"))
            .first()
        )

        dfs = [
            read_small_file_records(
                self._spark, paths, ~is_workbook & ~is_large
            ).withColumn("skipped_sheet", lit(None))
        ]
        if large_file_count:
            dfs.append(read_large_file_records(self._spark, paths, is_large))
        if workbook_count:
            dfs.append(parse_workbooks(files.filter(is_workbook)))
        readable = (
            visible
            if file_count == len(visible)
            else {name for (name,) in files.select(file_name()).collect()}
        )
        if skipped := self.passed_over(
            name for name in all_names if name not in readable
        ):
            dfs.append(self._spark.createDataFrame(zip(skipped), "file_name string"))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each (file_name, content) row to a file, byte for byte, from the executors.

    Files are stored under a hash of their name to prevent overlong names, path traversal, names that Spark
    treats as hidden and non-CSV extensions. The original names are saved in a mapping table in the folder.
    """
    target = SharedPath(archive.sparkSession, folder)
    target.make_folder()
    scheme, _, location = target.uri().partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{location}"

    def write_files(batches: Iterator) -> Iterator:
        from pyarrow.fs import FileSystem

        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                with file_system.open_output_stream(
                    f"{path}/{name}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content")

    stored_name = concat(sha2("file_name", 256), lit(".csv"))
    files = archive.select(
        stored_name.alias("file_name"), col("file_name").alias("true_name"), "content"
    )
    files.mapInArrow(write_files, _NAME_MAPPING_SCHEMA).write.parquet(
        f"{target}/{_ORIGINAL_NAMES}/pairs", mode="append"
    )
