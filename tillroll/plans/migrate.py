"""Full refresh of the star schema from staging: validated, resumable and published atomically."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.merges import MERGE_AUXILIARY_TABLES
from tillroll.operators.frames import row_counts
from tillroll.plans.marts import has_marts, record_source_state, write_marts
from tillroll.quality.star_checks import audit, require_valid_keys
from tillroll.session import run_concurrently
from tillroll.sources.store import Draft, publishing
from tillroll.sources.tables import (
    fingerprint_files,
    resolve_staging_paths,
    read_staging_paths,
    read_release_star,
    fingerprint_star,
)
from tillroll.star.writers import WRITERS

AUDIT_TABLE = "constraint_audit"

# Tables within a chain are written sequentially; the chains run concurrently.
_TABLE_CHAINS = (
    ["products"],
    ["customers"],
    ["invoices", "invoice_lines"],
    ["quarantine"],
)


class MigrationStopped(RuntimeError):
    """Raised when the migration is stopped on request. Rerunning it resumes from that point."""


def write_star(
    draft: Draft,
    staging: DataFrame,
    run_id: str,
    stop_before: Callable[[str], bool] | None = None,
) -> None:
    """Write and validate the star schema. Retries with the same `run_id` reuse completed tables."""

    def write_chain(table_names: list[str]) -> None:
        for name in table_names:
            if stop_before and stop_before(name):
                raise MigrationStopped(f"stopped before {name}")
            draft.once(run_id, name, partial(WRITERS[name], staging=staging))

    run_concurrently(
        draft.spark,
        *(partial(write_chain, table_names) for table_names in _TABLE_CHAINS),
    )
    require_valid_keys(draft.replace(AUDIT_TABLE, audit(read_release_star(draft))))
    # The auxiliary tables describe the data just replaced. Drop them so the next merge doesn't use stale state.
    draft.drop(*MERGE_AUXILIARY_TABLES)


def migrate(
    spark: SparkSession,
    staging_location: str,
    star_location: str,
    stop_before: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Atomically overwrite the four star schema tables and return their row counts.

    `stop_before` is called before each table and can stop the run, e.g. when a maintenance window has closed.
    After a stop or a crash, the next run reuses the completed tables unless staging has changed.
    Any marts published at `star_location` are rebuilt in the same release.
    """
    staging_paths = resolve_staging_paths(spark, staging_location)
    with publishing(spark, star_location) as draft:
        write_star(
            draft,
            read_staging_paths(spark, staging_paths),
            fingerprint_files(spark, *staging_paths),
            stop_before,
        )
        if has_marts(draft):
            write_marts(draft, read_release_star(draft))
            record_source_state(draft, fingerprint_star(draft))
    return row_counts(read_release_star(draft).tables())
