"""Atomic publishing of multiple Parquet tables.

Every write goes to a new folder, and nothing is overwritten or deleted. A numbered release manifest
lists the folders of each table. Readers use the latest release, so they never see the output of a
failed or in-progress run.

    <location>/_releases/0000000002.json
    <location>/products/write_id=0000000002-9f1c2ab0/part-*.parquet

Each location supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillroll.functions.rules import first_matching_label
from tillroll.operators.frames import filter_by_keys
from tillroll.session import run_concurrently
from tillroll.sources.files import SharedPath

# An upsert writes only the changed rows, as a patch. The table is compacted once it exceeds this many.
MAX_PATCHES = 16
# Tiered compaction: this many appended folders are merged into one, as are this many merged folders, and
# so on. Folder count and write amplification then grow only logarithmically with the number of appends.
FOLDERS_PER_MERGE = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in a release manifest. Folder paths are relative to the location."""

    schema: dict
    folders: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    patches: Sequence[str] = ()
    appends: int = 0


def _parse_tables(entries: Mapping[str, dict]) -> dict[str, _TableEntry]:
    return {name: _TableEntry(**entry) for name, entry in entries.items()}


def _release_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_release(releases_dir: SharedPath) -> SharedPath | None:
    """Return the path of the latest release manifest, or None if there is none.

    Release numbers are consecutive, so as long as the first release exists, an exponential search
    avoids listing the directory.
    """

    def is_missing(number: int) -> bool:
        return not (releases_dir / _release_name(number)).exists()

    if is_missing(1):
        names = releases_dir.names("*.json")
        return releases_dir / names[-1] if names else None
    upper = 2
    while not is_missing(upper):
        upper *= 2
    return releases_dir / _release_name(
        bisect_left(range(upper), True, upper // 2 + 1, key=is_missing) - 1
    )


class Release:
    """A point-in-time snapshot of the tables published at a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = SharedPath(spark, location)
        manifest_path = _find_latest_release(self.root / "_releases")
        manifest = json.loads(manifest_path.read_text()) if manifest_path else {}
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables = _parse_tables(manifest.get("tables", {}))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's base and patch folders, oldest first."""
        table = self._table(name)
        return [f"{self.root}/{folder}" for folder in (*table.folders, *table.patches)]

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the latest upsert for each key (merge-on-read)."""
        table = self._table(name)
        columns = StructType.fromJson(table.schema).names
        base_df = self._scan(name, table.folders).select(*columns)
        if not table.patches:
            return base_df
        patches_df = self._scan(name, table.patches)
        unchanged_df = filter_by_keys(base_df, patches_df, table.key, "left_anti")
        if len(table.patches) > 1:
            latest_first = Window.partitionBy(*table.key).orderBy(desc("_patch"))
            patches_df = patches_df.withColumn(
                "_age", row_number().over(latest_first)
            ).filter("_age = 1")
        return unchanged_df.unionByName(
            patches_df.filter(~col("_removed")).select(*columns)
        )

    def create_views(self, *names: str) -> None:
        """Register the named tables, or all tables by default, as temporary views."""
        for name in names or self:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> _TableEntry:
        if name not in self:
            raise LookupError(f"no table {name} is published at {self.root}")
        return self._tables[name]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self._tables[name]
        schema = (
            StructType.fromJson(table.schema)
            .add("_patch", "integer")
            .add("_removed", "boolean")
        )
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))


class Draft(Release):
    """The next, uncommitted release. It reads its own writes; other readers see them once published."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.number += 1

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with `rows` and return the written table."""
        folder = self._write(name, rows, partition_by)
        self._tables[name] = _TableEntry(
            rows.schema.jsonValue(), [folder], partition_by
        )
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *entry) for entry in tables.items())
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `rows` to a table and return only those rows, read back from storage."""
        folder = self._write(name, rows, partition_by)
        self._attach(name, folder, rows.schema, partition_by)
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")

    def append_split(
        self, rows: DataFrame, tables: Mapping[str, tuple[Column, Sequence[str]]]
    ) -> DataFrame:
        """Append each row to the first table whose condition it matches, in a single pass.

        `tables` maps each table name to its condition and output columns. Returns all of `rows`
        read back from storage, including those that match no condition.
        """
        destination = first_matching_label(
            {name: condition for name, (condition, _) in tables.items()}, "none"
        )
        folder = self._write(
            "+".join(tables), rows.withColumn("table", destination), ["table"]
        )
        for name, (_, columns) in tables.items():
            partition_dir = f"{folder}/table={name}"
            (self.root / partition_dir).make_folder()
            self._attach(
                name,
                partition_dir,
                StructType([rows.schema[column] for column in columns]),
            )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.root}/{folder}")
            .drop("table")
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert or update rows using null-safe key matching. `rows` must have one row per key.

        `removed` names a boolean tombstone column that marks keys to delete instead.
        """
        patch_df = rows.withColumn("_removed", col(removed) if removed else lit(False))
        columns = [column for column in rows.columns if column != removed]
        if name not in self:
            self.replace(
                name, patch_df.filter(~col("_removed")).select(*columns), partition_by
            )
            return
        table = self._tables[name]
        patch_df = patch_df.select(
            *columns, lit(len(table.patches)).alias("_patch"), "_removed"
        )
        patches = [*table.patches, self._write(name, patch_df, table.partition_by)]
        self._tables[name] = replace(table, key=key, patches=patches)
        if len(patches) > MAX_PATCHES:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by many appends or upserts.

        Rows written together stay clustered, so time filters can still skip files.
        """
        df = self.read(name)
        partition_by = self._table(name).partition_by
        self.replace(
            name,
            df.hint("rebalance", *partition_by) if partition_by else df,
            partition_by,
        )

    def drop(self, *names: str) -> None:
        """Drop tables from this release. Their files are retained for readers of earlier releases."""
        for name in names:
            self._tables.pop(name, None)

    def once(self, run: str, step: str, write_fn: Callable[[Draft], None]) -> None:
        """Execute a step of `run`, or reuse its output if an interrupted attempt already completed it.

        Completed steps are recorded in a journal alongside the releases. Steps may run concurrently.
        """
        journal_dir = self.root / f"_journal/{self.number:010d}-{run}"
        entry_path = journal_dir / f"{step}.json"
        if entry_path.exists():
            logger.info("%s was finished by an earlier attempt", step)
        else:
            journal_dir.add_file(
                f"{step}.json", json.dumps(self._changes_by(write_fn), default=asdict)
            )
            logger.info("finished %s", step)
        changes = json.loads(entry_path.read_text())
        self.drop(*changes["dropped"])
        self._tables.update(_parse_tables(changes["written"]))

    def publish(self) -> None:
        """Commit this draft by writing its release manifest.

        Raises FileExistsError if another writer has published since the draft was created.
        """
        manifest = {"number": self.number, "notes": self.notes, "tables": self._tables}
        (self.root / "_releases").add_file(
            _release_name(self.number), json.dumps(manifest, default=asdict)
        )
        logger.info("published release %d of %s", self.number, self.root)

    def _changes_by(self, write_fn: Callable[[Draft], None]) -> dict:
        """Run `write_fn` on a copy of this draft, isolated from other steps, and return its changes."""
        original = dict(self._tables)
        draft_copy = copy.copy(self)
        draft_copy._tables = dict(original)
        write_fn(draft_copy)
        return {
            "written": {
                name: table
                for name, table in draft_copy._tables.items()
                if table != original.get(name)
            },
            "dropped": [name for name in original if name not in draft_copy],
        }

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{name}/write_id={self.number:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(
            f"{self.root}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _attach(
        self,
        name: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        table = self._tables.get(name) or _TableEntry(
            schema.jsonValue(), partition_by=partition_by
        )
        self._tables[name] = table = replace(
            table, folders=[*table.folders, folder], appends=table.appends + 1
        )
        merge_count, carry = 1, table.appends
        while carry % FOLDERS_PER_MERGE == 0:
            merge_count = merge_count + FOLDERS_PER_MERGE - 1
            carry = carry // FOLDERS_PER_MERGE
        if merge_count > 1:
            df = self._scan(name, table.folders[-merge_count:]).select(
                *StructType.fromJson(table.schema).names
            )
            merged_folder = self._write(name, df, table.partition_by)
            self._tables[name] = replace(
                table, folders=[*table.folders[:-merge_count], merged_folder]
            )


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[Draft]:
    """Yield a draft and publish it if the block exits without an exception."""
    draft = Draft(spark, location)
    yield draft
    draft.publish()


def publish_table(
    rows: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace a single table in a new release and return the written table."""
    with publishing(rows.sparkSession, location) as draft:
        return draft.replace(name, rows, partition_by)
