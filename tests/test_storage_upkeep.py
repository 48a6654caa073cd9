"""Tests for warehouse cleanup: retention of data that derived tables need, and storage reports."""

import shutil
from datetime import timedelta

import pytest

from poolflow import commands
from poolflow.jobs.change_feed import feature_changes
from poolflow.jobs.feature_table import update_features_incrementally
from poolflow.jobs.storage_upkeep import storage_report, superseded_folders
from poolflow.operators.metrics import METRIC_KEY
from poolflow.sources.warehouse import Warehouse
from tests.comparison import assert_rows_equal
from tests.made_up import PRICE_POOL, make_metric_row


@pytest.fixture
def store_count(spark, tables_of, out):
    """Return a function that upserts the warehouse's only metric row, each time as a new run."""

    def upsert_count(tx_count: int) -> None:
        metrics_df = tables_of(
            daily_metrics=[make_metric_row(PRICE_POOL, 0, tx_count)]
        ).daily_metrics
        Warehouse(spark, out).daily_metrics.upsert(metrics_df, METRIC_KEY)

    return upsert_count


def delete_obsolete_files(spark, warehouse_dir: str) -> list[str]:
    """Delete the superseded folders, as a storage admin would, and return their table names."""
    superseded_rows = superseded_folders(spark, warehouse_dir).collect()
    for row in superseded_rows:
        shutil.rmtree(row.superseded_folder)
    return [row.table_name for row in superseded_rows]


def test_derived_tables_update_incrementally_after_cleanup(spark, out, store_count):
    warehouse = Warehouse(spark, out)
    store_count(1)
    update_features_incrementally(warehouse)
    warehouse.feature_changes.note(features_version=warehouse.pool_features.version)
    for count in (2, 3):
        store_count(count)
    assert delete_obsolete_files(spark, out) == ["daily_metrics"]
    assert not update_features_incrementally(warehouse).report["rebuilt"]

    assert delete_obsolete_files(spark, out) == ["daily_metrics", "feature_tails"]
    changes_df = feature_changes(warehouse, since=1).select("change", "tx_count")
    assert_rows_equal(changes_df, [("before", 1), ("after", 3)])

    warehouse.feature_changes.note(features_version=warehouse.pool_features.version)
    assert delete_obsolete_files(spark, out) == ["pool_features"]
    assert {row.state for row in storage_report(spark, out).collect()} == {"live"}


def test_storage_report_groups_rows_by_retention_state(spark, out, store_count):
    for count in range(4):
        store_count(count)
    Warehouse(spark, out).pool_features.note(metrics_version=1)
    for grace_hours, unreferenced_state in [(1, "recent"), (0, "dead")]:
        report_df = commands.storage_report(spark, out, grace_hours)
        expected = [("live", 1, 1), ("awaited", 1, 1), (unreferenced_state, 2, 2)]
        assert_rows_equal(
            report_df.drop("bytes"),
            [("daily_metrics", "2025-01-01", *row) for row in expected],
        )

    superseded_bytes = sum(
        row.bytes for row in superseded_folders(spark, out).collect()
    )
    assert report_df.filter("state = 'dead'").first().bytes == superseded_bytes > 0
    assert superseded_folders(spark, out, timedelta(hours=1)).isEmpty()


def test_storage_report_is_empty_without_tables(spark, out):
    assert storage_report(spark, out).isEmpty()
