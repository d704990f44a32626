"""Constraint checks for the star schema, on stored data and against the incoming feed."""

import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.money import total
from tillroll.functions.rules import any_of, all_not_null, is_non_cancelled
from tillroll.operators.constraints import (
    count_key_usage,
    find_orphan_keys,
    find_primary_key_violations,
    count_serial_key_violations,
)
from tillroll.operators.frames import union_all
from tillroll.schemas import STAR_TABLES, Star

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
NOT_NULL = "not_null"

_FEED_PARENTS = {"customer_id": "customers", "stock_code": "products"}

logger = logging.getLogger(__name__)


class KeyConstraintError(RuntimeError):
    """Raised when a star schema table violates a primary or foreign key constraint."""


def audit(star: Star) -> DataFrame:
    """Return one row per declared constraint, with the number of rows that violate it.

    Primary key violations are rows with a null key, plus all but one row of each duplicate key.
    """
    line_id_violations = count_serial_key_violations(star.invoice_lines, "line_id")
    return _sum_violations(
        [
            _build_findings(
                line_id_violations,
                ("invoice_lines", PRIMARY_KEY, "line_id", col("row_count")),
            ),
            *(
                findings
                for table_name in STAR_TABLES
                for findings in _check_keys(star, table_name)
            ),
            *(_check_not_null(star, table_name) for table_name in STAR_TABLES),
            _build_zero_findings(star),
        ]
    )


def require_valid_keys(findings: DataFrame) -> None:
    """Raise if `audit` found a key violation. NOT NULL violations are only logged."""
    violations = findings.filter(col("violating_rows") > 0).collect()
    for finding in violations:
        logger.warning("%s: %s on %s is broken by %d rows", *finding)
    invalid_keys = [
        f"{finding.table_name}.{finding.column_name}"
        for finding in violations
        if finding.rule != NOT_NULL
    ]
    if invalid_keys:
        raise KeyConstraintError(", ".join(sorted(invalid_keys)))


def require_parents(star: Star, table_name: str) -> None:
    """Raise unless each row of the table references exactly one row in each parent table."""
    require_valid_keys(_sum_violations(_check_keys(star, table_name)))


def _build_findings(
    df: DataFrame, *constraints: tuple[str, str, str, Column]
) -> DataFrame:
    """Explode each row into one finding per (table, rule, column, violation count) constraint."""
    finding_structs = (
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            violation_count.cast("long").alias("violating_rows"),
        )
        for table, rule, column, violation_count in constraints
    )
    return df.select(inline(array(*finding_structs)))


def _sum_violations(findings: Iterable[DataFrame]) -> DataFrame:
    per_constraint = union_all(findings).groupBy("table_name", "rule", "column_name")
    return per_constraint.agg(total(col("violating_rows")).alias("violating_rows"))


def _check_keys(star: Star, table_name: str) -> Iterator[DataFrame]:
    """For each foreign key, yield findings for orphan rows and for null or duplicate parent keys."""
    parent_count = col("parent_rows")
    child_count = col("child_rows")
    for key, parent in STAR_TABLES[table_name].parents.items():
        candidates = count_key_usage(
            star.table(parent), star.table(table_name), key
        ).filter((parent_count != 1) | ~all_not_null(key))
        pk_violations = when(~all_not_null(key), parent_count).when(
            parent_count > 1, parent_count - 1
        )
        fk_violations = when(all_not_null(key) & (parent_count == 0), child_count)
        yield _build_findings(
            candidates,
            (parent, PRIMARY_KEY, key, pk_violations),
            (table_name, FOREIGN_KEY, key, fk_violations),
        )


def _check_not_null(star: Star, table_name: str) -> DataFrame:
    required = STAR_TABLES[table_name].required
    # The filter lets Parquet use its null counts to skip row groups that have no nulls.
    null_rows = star.table(table_name).filter(any_of(map(isnull, required)))
    return _build_findings(
        null_rows,
        *((table_name, NOT_NULL, column, isnull(column)) for column in required),
    )


def _build_zero_findings(star: Star) -> DataFrame:
    """Return a zero count for every declared constraint, so the audit also lists those that pass."""
    zero = lit(0)
    constraints = []
    for table_name, spec in STAR_TABLES.items():
        rule_columns = {
            PRIMARY_KEY: [spec.key],
            FOREIGN_KEY: spec.parents,
            NOT_NULL: spec.required,
        }
        constraints += [
            (table_name, rule, column, zero)
            for rule in rule_columns
            for column in rule_columns[rule]
        ]
    return _build_findings(star.products.sparkSession.range(0, 1, 1, 1), *constraints)


def unique_violations(star: Star, feed: DataFrame) -> DataFrame:
    """Return primary keys that would be null or duplicated if the feed were appended instead of merged."""

    def find_violations(table_name: str) -> DataFrame:
        spec = STAR_TABLES[table_name]
        columns = spec.schema.names
        non_cancelled = feed.filter(is_non_cancelled())
        incoming = (
            non_cancelled.filter(all_not_null("customer_id"))
            if "customer_id" in columns
            else non_cancelled
        )
        new_keys = (
            incoming.select(*columns)
            .distinct()
            .select(spec.key, lit(False).alias("stored"))
        )
        stored_keys = star.table(table_name).select(spec.key, lit(True).alias("stored"))
        return find_primary_key_violations(
            stored_keys.unionByName(new_keys),
            [spec.key],
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("new_rows"),
        ).select(
            lit(table_name).alias("table_name"),
            col(spec.key).alias("key_value"),
            "stored_rows",
            "new_rows",
        )

    return union_all(map(find_violations, ("products", "customers", "invoices")))


def foreign_key_violations(star: Star, feed: DataFrame) -> DataFrame:
    """Return customer, invoice and product keys in the star schema or feed that have no stored parent row."""
    child_tables = [
        (f"stored_{name}", star.table(name), spec.parents)
        for name, spec in STAR_TABLES.items()
    ]
    feed_records = feed.select("record_id", *_FEED_PARENTS).distinct()
    return union_all(
        find_orphan_keys(child, star.table(parent), key).select(
            lit(name).alias("child_table"), lit(key).alias("column_name"), "*"
        )
        for name, child, parents in [
            *child_tables,
            ("transaction_feed", feed_records, _FEED_PARENTS),
        ]
        for key, parent in parents.items()
    )
