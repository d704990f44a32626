"""Test that the cost of an export batch does not grow with load history. All files are synthetic."""

from tests.support import bag, create_df
from tillroll.operators.lookup import lookup
from tillroll.schemas import EXPORT_ARCHIVE
from tillroll.sources import exports


def test_original_name_lookup_is_limited_to_current_batch(spark, tmp_path, monkeypatch):
    lookup_row_counts = []

    def lookup_spy(df, table, keys, how):
        lookup_row_counts.append(table.count())
        return lookup(df, table, keys, how)

    monkeypatch.setattr(exports, "lookup", lookup_spy)
    exports.unpack_archive(
        create_df(spark, [("new.csv", "x")], EXPORT_ARCHIVE), str(tmp_path)
    )
    (stored_path,) = tmp_path.glob("*.csv")
    exports.unpack_archive(
        create_df(spark, [(f"{n}.csv", "x") for n in range(200)], EXPORT_ARCHIVE),
        str(tmp_path),
    )
    batch_df = create_df(
        spark,
        [(stored_path.name,), (stored_path.name,), ("plain.csv",)],
        "file_name string",
    )
    resolved_df = exports.ExportFolder(spark, str(tmp_path)).with_true_names(batch_df)
    assert bag(resolved_df) == bag([("new.csv",), ("new.csv",), ("plain.csv",)])
    assert lookup_row_counts == [1]


def test_unseen_names_lists_only_files_skipped_by_streaming(spark, tmp_path):
    exports.unpack_archive(
        create_df(spark, [("stored.csv", "x")], EXPORT_ARCHIVE), str(tmp_path)
    )
    for name, content in {
        "a + b%.csv": "x",
        "empty.csv": "",
        "_hidden.csv": "x",
    }.items():
        (tmp_path / name).write_text(content)
    assert bag(exports.ExportFolder(spark, str(tmp_path)).unseen_names()) == bag(
        [("empty.csv",), ("_hidden.csv",)]
    )
