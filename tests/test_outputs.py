"""Tests for versioned folders, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetmart.errors import InputError, ParameterError, TargetError
from fleetmart.sources import files
from fleetmart.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_shared_root,
    workspace,
)
from fleetmart.sources.upserts import UpsertTable
from fleetmart.sources.versions import VersionedFolder


def write_note(folder: VersionedFolder, text: str):
    with folder.new_version() as version:
        files.write_text(folder.spark, f"{version.path}/note", text)


def read_note(folder: VersionedFolder) -> str:
    return files.read_text(folder.spark, f"{folder.current()}/note")


def test_version_is_visible_only_after_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InputError):
        folder.current()
    write_note(folder, "первый")
    with pytest.raises(ZeroDivisionError), folder.new_version() as failing_version:
        files.write_text(spark, f"{failing_version.path}/note", "second")
        assert read_note(folder) == "первый"
        raise ZeroDivisionError
    assert (read_note(folder), folder.unfinished()) == ("первый", [])

    write_note(folder, "third")
    assert [
        Path(version.path, "note").read_text("utf-8") for version in folder.versions()
    ] == ["первый", "third"]


def test_commit_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(TargetError), folder.new_version():
        write_note(folder, "faster")
    assert read_note(folder) == "faster"


def test_unmanaged_files_require_force_and_are_preserved(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("keep me")
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(TargetError):
        folder.require_unused()
    write_note(folder.require_unused(force=True), "ours")
    assert (tmp_path / "theirs.txt").read_text() == "keep me"


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], "key DIV 10", max_pending=2)
    expected = {}
    for batch in range(6):
        updates = {key: batch for key in range(batch, batch + 3) if batch != 4}
        table.upsert(
            spark.createDataFrame(updates.items(), "key int, value int").coalesce(1),
            f"day-{batch}",
        )
        table.upsert(spark.createDataFrame([(0, -1)], "key int, value int"), "day-0")
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    rows_per_version = [
        spark.read.schema("key int").parquet(f"{version.path}/rows").count()
        for version in table.folder.versions()
    ]
    assert rows_per_version == [3, 3, 3, 6, 0, 3]


def test_compacts_only_partitions_over_max_pending_and_prunes_reads(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], "id DIV 10", max_pending=1)
    table.upsert(spark.range(30).selectExpr("id", "0 AS value"), "all")
    for value in (1, 2):
        table.upsert(spark.range(1).selectExpr("id", f"{value} AS value"), str(value))
    assert spark.read.parquet(f"{table.folder.current()}/rows").count() == 10
    assert dict(table.read().collect()) == dict.fromkeys(range(30), 0) | {0: 2}
    assert dict(table.read(near=spark.range(25, 50)).collect()) == dict.fromkeys(
        range(20, 30), 0
    )
    assert table.read(near=spark.range(0)).collect() == []


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize_scoped:
        scoped_df = materialize_scoped(spark.range(3))
        unscoped_df = materialize(spark.range(3))
        raise ZeroDivisionError
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_DIR_SETTING: "hdfs:///work"}
    )
    assert get_shared_root(configured_session) == "hdfs:///work"
    with pytest.raises(ParameterError, match=CHECKPOINT_DIR_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
