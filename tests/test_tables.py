"""Tests for table storage, materialized DataFrames and the shared checkpoint directory."""

import shutil
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, when

from rollmatch import files
from rollmatch.sources.tables import KeyedTable, Table
from rollmatch.workspace import (
    materialize,
    persisted,
    run_concurrently,
    get_shared_folder,
    short_lived_steps,
)
from tests.helpers import to_multiset, frame, explain_plan


def ids(df):
    return sorted(row.id for row in df.collect())


def stop(*_):
    raise InterruptedError


def test_replace_interrupted_before_commit_preserves_existing_data(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path)).replace(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", stop)
        table.replace(spark.range(10, 12))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(spark.range(20, 21)).read()) == [20]


def test_failed_validation_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5), check=stop)
    assert ids(table.read()) == [0]


def test_replace_from_own_snapshot_keeps_snapshot_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_filtered_read_uses_partition_pruning(spark, tmp_path):
    df = spark.range(4).withColumn("kind", when(col("id") < 1, "a").otherwise("b"))
    filtered_df = (
        Table(spark, str(tmp_path))
        .replace(df, partition_by=["kind"])
        .read()
        .where("kind = 'a'")
    )
    assert ids(filtered_df) == [0]
    assert "PartitionFilters: [isnotnull(kind" in explain_plan(filtered_df)


def test_append_is_idempotent_and_compaction_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for commit_id in range(16):
        for _ in range(2):
            table.append(spark.range(commit_id, commit_id + 1), commit_id)
    for superseded_dir in table.commits.superseded():
        shutil.rmtree(urlparse(superseded_dir).path)
    assert ids(table.read()) == list(range(16))
    assert ids(table.read(before=15)) == list(range(15))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_append_and_read_returns_appended_rows_before_and_after_compaction(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    for commit_id in range(8):
        appended_df = table.append_and_read(
            spark.range(commit_id, commit_id + 1), commit_id
        )
        assert appended_df.inputFiles() and ids(appended_df) == [commit_id]
    for superseded_dir in table.commits.superseded():
        shutil.rmtree(urlparse(superseded_dir).path)
    assert ids(table.append_and_read(spark.range(7, 8), 7)) == [7]
    assert ids(table.read()) == list(range(8))


def test_cleanup_bounds_directory_count_and_preserves_unrelated_directories(
    spark, tmp_path
):
    unrelated_dirs = {"00000000-00000000-0123456789ab", "notes"}
    for name in unrelated_dirs:
        (tmp_path / name).mkdir()
    table = Table(spark, str(tmp_path))
    for commit_id in range(100):
        table.append(spark.range(commit_id, commit_id + 1, numPartitions=1), commit_id)
    remaining_names = {path.name for path in tmp_path.iterdir()}
    assert unrelated_dirs <= remaining_names and len(remaining_names) < 15
    assert ids(table.read()) == list(range(100))


def test_late_arriving_stale_rows_do_not_revert_updates_or_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], newest=["version"])

    def upsert(*rows):
        table.upsert(
            frame(spark, "k string, version bigint, value string, gone boolean", rows),
            delete_flag="gone",
        )

    upsert(("a", 2, "new", False), ("b", 2, None, True), ("c", 1, "first", False))
    upsert(("c", 1, "second", False))
    table.compact()
    upsert(("a", 1, "old", False), ("b", 1, "old", False))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2, "new"), ("c", 1, "second")]
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_paths = materialize(spark.range(3)).inputFiles()
    assert all(
        urlparse(path).path.startswith(urlparse(get_shared_folder(spark)).path)
        for path in materialized_paths
    )


def test_short_lived_steps_deletes_only_files_materialized_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        temp_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, lambda: materialize(retained_df)),
        ]
        temp_paths = [path for df in temp_dfs for path in df.inputFiles()]
        assert all(files.exists(spark, path) for path in temp_paths)
    assert not any(files.exists(spark, path) for path in temp_paths)
    assert ids(retained_df) == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_persisted_unpersists_on_exception(spark):
    df = spark.range(77)
    with pytest.raises(InterruptedError), persisted(df):
        assert df.is_cached
        stop()
    assert not df.is_cached
