"""Test table publishing and the storage location of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import bag, create_df
from tillroll.sources import store
from tillroll.sources.scratch import materialize, scratch_location
from tillroll.sources.store import Draft, Release, publish_table, publishing


def test_publish_is_atomic_with_snapshot_isolation(spark, tmp_path):
    with publishing(spark, tmp_path) as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(1)})
    previous_release = Release(spark, tmp_path)
    with publishing(spark, tmp_path) as draft:
        draft.replace("a", spark.range(2))
        assert Release(spark, tmp_path).read("a").count() == 1
        draft.append("b", spark.range(2))
    latest_release = Release(spark, tmp_path)
    assert [latest_release.read(name).count() for name in latest_release] == [2, 3]
    assert [previous_release.read(name).count() for name in previous_release] == [1, 1]


def test_failed_write_does_not_publish_or_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publish_table(spark.range(3), tmp_path, "a")
    existing_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="made to fail"), publishing(
        spark, tmp_path
    ) as draft:
        draft.replace("a", spark.range(5))
        draft.replace(
            "b", spark.range(1).selectExpr("int(raise_error('made to fail')) as id")
        )
    assert Release(spark, tmp_path).read("a").count() == 3
    assert existing_files <= set(tmp_path.rglob("*"))


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_draft = Draft(spark, tmp_path)
    second_draft = Draft(spark, tmp_path)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_retry_reuses_writes_and_drops_from_completed_step(spark, tmp_path):
    def run_step(draft: Draft) -> None:
        draft.replace("new", spark.range(1))
        draft.drop("old")

    publish_table(spark.range(1), tmp_path, "old")
    Draft(spark, tmp_path).once("run", "step", run_step)
    with publishing(spark, tmp_path) as draft:
        draft.once("run", "step", lambda _: pytest.fail("the step was done again"))
    assert list(Release(spark, tmp_path)) == ["new"]


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="products"):
        Release(spark, tmp_path).read("products")


def test_upsert_updates_inserts_and_deletes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    expected = {}
    patches = [
        {"a": 1, None: 1, "x": None},
        {None: 2, "b": 2},
        {"a": None, "b": 3},
        {"a": 4},
        {None: None},
    ]
    for patch in patches:
        changes_df = create_df(
            spark, patch.items(), "key string, value int"
        ).selectExpr("*", "value is null as gone")
        with publishing(spark, tmp_path) as draft:
            draft.upsert("table", changes_df, ["key"], removed="gone")
        expected = {
            key: value for key, value in (expected | patch).items() if value is not None
        }
        assert bag(Release(spark, tmp_path).read("table")) == bag(expected.items())
    assert len(draft.folders("table")) == 2


def test_appends_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 3)
    folder_counts = []
    for row_id in range(11):
        with publishing(spark, tmp_path) as draft:
            draft.append(
                "table",
                spark.range(row_id, row_id + 1).selectExpr("id", "id % 2 as side"),
                ["side"],
            )
        folder_counts.append(len(draft.folders("table")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert bag(Release(spark, tmp_path).read("table")) == bag(
        (row_id, row_id % 2) for row_id in range(11)
    )


def test_latest_release_is_found_after_archiving_old_releases(spark, tmp_path):
    for release_number in range(1, 19):
        Draft(spark, tmp_path).publish()
        assert Release(spark, tmp_path).number == release_number
    (tmp_path / "_releases" / "0000000001.json").rename(tmp_path / "archived.json")
    assert Release(spark, tmp_path).number == 18


def test_paths_support_spaces_and_special_characters(spark, tmp_path):
    df = spark.range(4).selectExpr("id % 2 as side", "id")
    assert bag(
        publish_table(df, tmp_path / "año 100%", "a", partition_by=["side"])
    ) == bag(df)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_location_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
