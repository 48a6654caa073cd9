"""Tests for incremental feature updates and the nightly feature change feed."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lead

from poolflow.jobs.change_feed import (
    FEED_FEATURES,
    feature_changes,
    run_nightly_batches,
)
from poolflow.jobs.feature_table import update_features_incrementally
from poolflow.operators.features import pool_history_window, with_analyst_features
from poolflow.operators.metrics import METRIC_KEY
from poolflow.operators.running_features import CONTEXT_ROWS, TAIL_ROWS
from poolflow.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import address, get_block_number, day, make_metric_row, v3_swap

BUSY = address(1)
DORMANT = address(2)
NEW = address(3)
METRIC_HISTORY = [
    make_metric_row(BUSY, offset, offset * 7 % 11) for offset in range(-120, 0)
]
METRIC_HISTORY += [make_metric_row(DORMANT, offset, 3) for offset in (-70, -69)]


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    target_cols = {
        f"target_tx_{horizon}d_ahead": lead("tx_count", horizon).over(
            pool_history_window()
        )
        for horizon in (3, 7)
    }
    rebuilt_df = with_analyst_features(warehouse.daily_metrics.read()).withColumns(
        target_cols
    )
    assert_frames_equal(rebuilt_df, warehouse.pool_features.read())


@pytest.fixture
def warehouse(spark, tables_of, out) -> Warehouse:
    warehouse = Warehouse(spark, out)
    warehouse.daily_metrics.replace(
        tables_of(daily_metrics=METRIC_HISTORY).daily_metrics
    )
    assert update_features_incrementally(warehouse).report["rebuilt"]
    return warehouse


@pytest.fixture
def store(tables_of, warehouse):
    def upsert_metrics(*metrics: dict) -> None:
        warehouse.daily_metrics.upsert(
            tables_of(daily_metrics=metrics).daily_metrics, METRIC_KEY
        )

    return upsert_metrics


def test_catch_up_refresh_reads_only_affected_partitions(
    warehouse, store, partitions_read
):
    store(make_metric_row(BUSY, 0, 50), make_metric_row(NEW, 0, 1))
    store(
        make_metric_row(BUSY, CONTEXT_ROWS - TAIL_ROWS, 99),
        make_metric_row(DORMANT, 2, 8),
    )
    partitions_read.clear()
    report = update_features_incrementally(warehouse).report
    assert (report["changed_pools"], report["pools_read_whole"]) == (3, 0)
    assert partitions_read["daily_metrics"] == {"2024-12-01", "2025-01-01"}
    assert partitions_read["pool_features"] >= {"2024-10-01", "2024-12-01"}
    assert not partitions_read["pool_features"] & {"2024-09-01", "2024-11-01"}
    assert_matches_full_rebuild(warehouse)


def test_update_recovers_from_interruption_and_changes_older_than_tail(
    warehouse, store, stop_once_at
):
    store(make_metric_row(BUSY, -1, 77))
    stop_once_at("feature_tails")
    with pytest.raises(InterruptedError):
        update_features_incrementally(warehouse)
    store(
        make_metric_row(BUSY, CONTEXT_ROWS - TAIL_ROWS - 1, 99),
        make_metric_row(DORMANT, -100, 5),
    )
    report = update_features_incrementally(warehouse).report
    assert (report["changed_pools"], report["pools_read_whole"]) == (2, 1)
    assert_matches_full_rebuild(warehouse)
    assert warehouse.feature_tails.read().count() == TAIL_ROWS + 3


def test_deleted_metrics_and_vacuumed_versions_trigger_full_rebuild(warehouse, store):
    warehouse.daily_metrics.delete_below("metric_date", day(-110))
    assert update_features_incrementally(warehouse).report["rebuilt"]
    store(make_metric_row(BUSY, -1, 77))
    warehouse.daily_metrics.vacuum()
    assert update_features_incrementally(warehouse).report["rebuilt"]
    assert_matches_full_rebuild(warehouse)


def test_nightly_batches_publish_changes_exactly_once_despite_interruptions(
    spark, tables_of, out, stop_once_at
):
    swaps = [(BUSY, -1), (BUSY, 0), (BUSY, 0), (NEW, 0), (BUSY, 1), (BUSY, 2)]
    logs = [
        v3_swap(pool, get_block_number(offset), tx)
        for tx, (pool, offset) in enumerate(swaps)
    ]
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pools=[made_up.make_pool_row(BUSY)],
        daily_metrics=[make_metric_row(BUSY, offset, 10) for offset in (-9, -5, -1)],
    )
    warehouse = Warehouse(spark, out)
    for failure_point in (
        "pool_features/versions/0000000002",
        "feature_changes/versions/0000000002",
    ):
        stop_once_at(failure_point)
        with pytest.raises(InterruptedError):
            run_nightly_batches(tables, Warehouse(spark, out), [day(0)])
    result = run_nightly_batches(tables, warehouse, [day(1), day(0)])

    first_batch = [
        (-9, "before", 10, 10, None),
        (-9, "after", 10, 10, 2),
        (0, "insert", 2, 23, None),
    ]
    second_batch = [
        (-5, "before", 10, 20, None),
        (-5, "after", 10, 20, 1),
        (1, "insert", 1, 24, None),
    ]
    expected = [
        (day(run_offset), day(offset), *values, None)
        for run_offset, changes in enumerate([first_batch, second_batch])
        for offset, *values in changes
    ]
    assert_rows_equal(
        result.rows.select("run_date", "metric_date", "change", *FEED_FEATURES),
        expected,
    )
    assert_matches_full_rebuild(warehouse)

    from_version = result.report["nights"][str(day(0))]["from_version"]
    assert_rows_equal(
        feature_changes(warehouse, from_version).drop("pool_address"),
        [row[1:] for row in expected],
    )

    version_files = sorted(Path(out).glob("*/versions/*.json"))
    assert (
        run_nightly_batches(tables, Warehouse(spark, out), [day(0)]).rows.count() == 3
    )
    assert sorted(Path(out).glob("*/versions/*.json")) == version_files
    assert warehouse.pool_features.superseded_folders(timedelta(days=1)) == []
