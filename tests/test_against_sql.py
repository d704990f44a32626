"""Compare queries with their reference SQL on realistic, edge-case and empty tables, and check result schemas."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.statements import STATEMENTS
from tests.support import assert_matches_sql
from tillroll.catalogue import get_named_queries

EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .splitlines()[1:]
)


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[query])
    if query.__name__ in EXPECTED_SCHEMAS:
        assert format_schema(result_df) == EXPECTED_SCHEMAS[query.__name__]


@pytest.mark.parametrize(
    "name",
    [name for name in EXPECTED_SCHEMAS if get_named_queries()[name] not in STATEMENTS],
)
def test_query_without_reference_sql_has_expected_schema(spark, empty_dir, name):
    assert (
        format_schema(get_named_queries()[name](spark, empty_dir))
        == EXPECTED_SCHEMAS[name]
    )
