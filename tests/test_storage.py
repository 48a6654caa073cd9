"""Tests for stored tables, scratch space and input tables."""

import json
import os
import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from poolflow import chain
from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.sources import scratch
from poolflow.sources.storage import OwnFolder, Storage
from poolflow.sources.stored_table import StoredTable, discover_tables
from poolflow.sources.tables import Tables, create_local_df
from tests.comparison import assert_rows_equal

SCHEMA = "block int, name string, value string"


@pytest.fixture
def table(spark, out) -> StoredTable:
    stored_table = StoredTable(spark, out, SCHEMA, "block div 10")
    stored_table.create_if_absent(
        create_local_df(spark, [(1, "a", "old"), (11, None, "old")], SCHEMA)
    )
    return stored_table


def test_unwritten_table_is_empty(spark, out):
    table = StoredTable(spark, out, SCHEMA)
    assert (table.version, table.read().columns) == (0, ["block", "name", "value"])
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    folders_before = table.folders()
    snapshot_df = table.read()
    updates_df = create_local_df(spark, [(11, None, "new"), (21, "c", "new")], SCHEMA)
    table.upsert(updates_df, ["block", "name"])
    assert_rows_equal(
        table.read(), [(1, "a", "old"), (11, None, "new"), (21, "c", "new")]
    )
    assert table.folders()["0"] == folders_before["0"]
    assert_rows_equal(snapshot_df, [(1, "a", "old"), (11, None, "old")])


def test_insert_missing_keeps_existing_rows_and_is_idempotent(spark, table):
    new_df = create_local_df(spark, [(11, None, "new"), (12, "b", "new")], SCHEMA)
    for _ in range(2):
        table.insert_missing(new_df, ["block", "name"])
        assert_rows_equal(
            table.read(), [(1, "a", "old"), (11, None, "old"), (12, "b", "new")]
        )


def test_delete_below_returns_deleted_count_and_keeps_rows_at_cutoff(table):
    assert [table.delete_below("block", 11), table.delete_below("block", 11)] == [1, 0]
    assert_rows_equal(table.read(), [(11, None, "old")])


def test_compacted_table_does_not_read_superseded_folders(spark, table):
    table.append(create_local_df(spark, [(2, "b", "new")], SCHEMA))
    old_folders = table.folders()["0"]
    table.compact()
    assert sorted(table.superseded_folders()) == sorted(
        f"{table.root}/{f}" for f in old_folders
    )
    assert not any(
        folder in file for folder in old_folders for file in table.read().inputFiles()
    )
    assert_rows_equal(
        table.read(), [(1, "a", "old"), (2, "b", "new"), (11, None, "old")]
    )


def test_vacuum_deletes_superseded_rows_after_grace_versions(spark, table):
    table.upsert(create_local_df(spark, [(1, "a", "new")], SCHEMA), ["block"])
    rows_on_disk = []
    for grace_versions in (1, 0, 0):
        table.vacuum(grace_versions)
        rows_on_disk.append(table.usage()[0])
    assert rows_on_disk == [3, 2, 2] and table.superseded_folders() == []
    assert_rows_equal(table.read(), [(1, "a", "new"), (11, None, "old")])


def test_vacuum_skips_folders_written_by_other_runs(spark, table, tmp_path):
    (initial_folder,) = table.folders()["0"]
    reopened_table = StoredTable(spark, table.root, SCHEMA, "block div 10")
    for value in ("second", "third"):
        reopened_table.upsert(
            create_local_df(spark, [(1, "a", value)], SCHEMA), ["block"]
        )
    reopened_table.vacuum()
    assert discover_tables(spark, str(tmp_path))["out"].superseded_folders() == [
        f"{table.root}/{initial_folder}"
    ]


def test_deleting_superseded_folders_leaves_only_live_rows_across_runs(
    spark, table, stop_once_at
):
    def reopen_table() -> StoredTable:
        return StoredTable(spark, table.root, SCHEMA, "block div 10")

    unrelated_files = [
        Path(table.root, name) for name in ("notes.txt", "data/mine/part=0/keep.txt")
    ]
    for file in unrelated_files:
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("not the table's")
    reopen_table().upsert(create_local_df(spark, [(12, "b", "new")], SCHEMA), ["block"])
    reopen_table().delete_below("block", 10)
    stop_once_at("versions")
    with pytest.raises(InterruptedError):
        reopen_table().append(create_local_df(spark, [(30, "c", "lost")], SCHEMA))
    assert reopen_table().usage()[0] == 4

    for folder in reopen_table().superseded_folders():
        shutil.rmtree(folder)
    assert_rows_equal(reopen_table().read(), [(11, None, "old"), (12, "b", "new")])
    assert reopen_table().usage()[0] == 2 and reopen_table().superseded_folders() == []
    assert all(file.exists() for file in unrelated_files)


def test_grace_period_starts_when_folder_is_superseded(spark, table, stop_once_at):
    def backdate_files_two_hours() -> None:
        for file in Path(table.root).rglob("*"):
            os.utime(file, (file.stat().st_mtime - 7200,) * 2)

    (old_folder,), hour = table.folders()["0"], timedelta(hours=1)
    backdate_files_two_hours()
    table.delete_below("block", 10)
    assert table.superseded_folders(hour) == []
    backdate_files_two_hours()
    stop_once_at("versions")
    with pytest.raises(InterruptedError):
        table.append(
            create_local_df(spark, [(30, "c", "about to be committed")], SCHEMA)
        )
    assert table.superseded_folders(hour) == [f"{table.root}/{old_folder}"]
    assert table.superseded_folders(3 * hour) == []


def test_changes_reads_only_folders_that_differ_between_versions(
    spark, table, partitions_read
):
    table.upsert(
        create_local_df(spark, [(11, None, "new"), (12, "b", None)], SCHEMA), ["block"]
    )
    table.upsert(create_local_df(spark, [(12, "b", None)], SCHEMA), ["block"])
    partitions_read.clear()
    expected = [
        (11, "before", None, "old"),
        (11, "after", None, "new"),
        (12, "insert", "b", None),
    ]
    assert_rows_equal(table.changes(["block"], ["name", "value"], 1), expected)
    assert_rows_equal(table.changes(["block"], ["name", "value"], 2, 3), [])
    assert_rows_equal(table.changes(["block"], ["name"], 2, 1), [(12, "delete", "b")])
    assert partitions_read["out"] == set(table.changed_partitions(1)) == {"1"}
    table.vacuum()
    for version, message in [(1, "freed"), (9, "no version 9")]:
        with pytest.raises(NotFoundError, match=message):
            table.changes(["block"], ["value"], version)


def test_latest_version_lookup_needs_few_existence_checks(spark, table, monkeypatch):
    versions_dir = Path(table.root, "versions")
    original_exists = Storage.exists
    calls = []
    content = (first_version_file := versions_dir / f"{1:010d}.json").read_text()
    for version in range(2, 1001):
        (versions_dir / f"{version:010d}.json").write_text(content)

    with monkeypatch.context() as patch:
        patch.delattr(Storage, "entries")
        patch.setattr(
            Storage,
            "exists",
            lambda *args: calls.append(args) or original_exists(*args),
        )
        reopened_table = StoredTable(spark, table.root, SCHEMA)
        assert reopened_table.version == 1000 and len(calls) < 40
        calls.clear()
        assert reopened_table.version == 1000 and len(calls) <= 3
    first_version_file.unlink()
    assert StoredTable(spark, table.root, SCHEMA).version == 1000


def test_merge_appends_compacts_in_tiers_and_skips_other_runs(spark, table):
    (initial_folder,), appended_rows, folder_counts = table.folders()["0"], [], []
    reopened_table = StoredTable(spark, table.root, SCHEMA, "block div 10")
    for block in range(2, 6):
        appended_rows.append((block, "b", "new"))
        reopened_table.append(
            create_local_df(spark, appended_rows[-1:], SCHEMA), last_block=block
        )
        reopened_table.merge_appends(fan_in=2)
        folder_counts.append(len(reopened_table.folders()["0"]))
    reopened_table.vacuum()
    assert (
        folder_counts == [2, 2, 3, 2]
        and initial_folder in reopened_table.folders()["0"]
    )
    assert_rows_equal(
        reopened_table.read(), [(1, "a", "old"), (11, None, "old"), *appended_rows]
    )
    assert (reopened_table.usage()[0], reopened_table.notes) == (6, {"last_block": 5})


def test_notes_persist_until_full_overwrite(table):
    table.append(table.read().limit(0), first=1)
    for _ in range(2):
        table.note(second=2)
    assert (table.version, table.notes) == (3, {"first": 1, "second": 2})
    table.replace(table.read())
    assert table.notes == {}


def test_reads_legacy_version_files_without_notes(spark, table):
    Storage(spark).create_text(
        f"{table.root}/versions/{2:010d}.json", json.dumps(table.folders())
    )
    assert (table.version, table.notes, table.read().count()) == (2, {}, 2)


def test_interrupted_vacuum_loses_no_rows(spark, table, monkeypatch):
    def raise_interrupted(folder: OwnFolder) -> None:
        raise InterruptedError

    for value in ("second", "third"):
        table.replace(create_local_df(spark, [(1, "a", value)], SCHEMA), ["0"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnFolder, "close", raise_interrupted)
        table.vacuum()
    assert_rows_equal(table.read(), [(1, "a", "third"), (11, None, "old")])
    table.vacuum()
    assert table.usage()[0] == 2


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.replace(spark.range(3, numPartitions=1))
    (file,) = (Path(uri.removeprefix("file://")) for uri in first_df.inputFiles())
    assert (
        checkpoint.replace(first_df.filter("id > 0")).count() == 2
        and not file.parent.exists()
    )


def test_plan_cleans_up_only_its_own_scratch_files(spark):
    earlier_df = scratch.materialize(spark.range(3, numPartitions=1))
    with scratch.with_own_scratch(lambda: scratch.materialize(earlier_df)) as scoped_df:
        (file,) = (Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles())
        later_df = scratch.materialize(scoped_df)
    assert earlier_df.count() == later_df.count() == 3 and not file.parent.exists()


def test_interrupted_commit_keeps_previous_version(spark, table, stop_once_at):
    stop_once_at("versions")
    with pytest.raises(InterruptedError):
        table.replace(create_local_df(spark, [(5, "x", "lost")], SCHEMA))
    table.create_if_absent(create_local_df(spark, [], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a", "old"), (11, None, "old")])


def test_version_file_is_never_overwritten(spark, out):
    storage = Storage(spark)
    storage.create_text(f"{out}/1.json", "first")
    with pytest.raises(FileExistsError):
        storage.create_text(f"{out}/1.json", "second")
    assert storage.read_text(f"{out}/1.json") == "first"


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch.staged(spark.range(3, numPartitions=1)) as staged_df:
        (file,) = (Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles())
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not file.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_tables_from_previous_runs_are_optional(spark, tmp_path, out):
    assert Tables(spark, str(tmp_path)).pools.isEmpty()
    for data_dir, table_name in ((str(tmp_path), "raw_logs"), (out, "pools")):
        with pytest.raises(NotFoundError, match=table_name):
            Tables(spark, data_dir).read(table_name)


def test_config_rejects_missing_or_too_many_settings(tables_of, monkeypatch):
    with pytest.raises(InvalidInputError, match="weth"):
        _ = tables_of(chain_config=[]).config
    monkeypatch.setattr(chain, "MAX_SETTINGS", 3)
    with pytest.raises(InvalidInputError, match="more than 3"):
        _ = tables_of().config
