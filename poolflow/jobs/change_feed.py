"""Nightly batches that collect metrics and publish feature inserts and updates to a change feed.

Each batch commits three tables in order: metrics, features and the feed. The last two each record
the upstream table version they have processed and catch up from there. Batches are therefore
idempotent: a rerun, whether or not it follows a failure, performs only the outstanding work.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from poolflow.chain import ALL_BLOCKS
from poolflow.jobs.collection import compute_known_pool_metrics
from poolflow.jobs.feature_table import update_features_incrementally
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators.blocks import get_block_range_for_days
from poolflow.operators.metrics import COUNT_COLUMNS, METRIC_KEY
from poolflow.operators.running_features import TARGETS
from poolflow.sources.tables import Tables, create_local_df
from poolflow.sources.warehouse import Warehouse

FEED_FEATURES = ("tx_count", "tx_count_cumulative", *TARGETS)


def feature_changes(
    warehouse: Warehouse, since: int, until: int | None = None
) -> DataFrame:
    """Return the net changes between two feature table versions, for consumers that missed runs.

    New rows have `change` set to 'insert'. Updated rows appear as a 'before' and 'after' pair.
    """
    return warehouse.pool_features.changes(METRIC_KEY, FEED_FEATURES, since, until)


def get_latest_swap_days(tables: Tables, count: int) -> list[date]:
    """Return the latest `count` dates with swaps in a registered pool, in ascending order."""
    days = (
        compute_known_pool_metrics(tables, ALL_BLOCKS).select("metric_date").distinct()
    )
    return sorted(day for (day,) in days.orderBy(desc("metric_date")).take(count))


def _initialize_feed(
    tables: Tables, warehouse: Warehouse, first_run_date: date
) -> None:
    """Backfill all dates before the first run and start the feed at that feature table version."""
    warehouse.pools.create_if_absent(tables.pools)
    warehouse.daily_metrics.create_if_absent(tables.daily_metrics)
    historical_metrics = compute_known_pool_metrics(tables, ALL_BLOCKS).filter(
        col("metric_date") < first_run_date
    )
    warehouse.daily_metrics.upsert(historical_metrics, METRIC_KEY)
    update_features_incrementally(warehouse)
    warehouse.feature_changes.note(features_version=warehouse.pool_features.version)


def _run_nightly_batch(tables: Tables, warehouse: Warehouse, run_date: date) -> dict:
    metrics = warehouse.daily_metrics
    feed = warehouse.feature_changes
    blocks = get_block_range_for_days(
        tables.block_headers, create_local_df(tables.spark, [(run_date,)], "day date")
    )
    counts = compute_known_pool_metrics(tables, blocks).filter(
        col("metric_date") == run_date
    )
    stored_counts = metrics.read([str(run_date.replace(day=1))]).filter(
        col("metric_date") == run_date
    )
    metrics.upsert(
        counts.join(stored_counts, [*METRIC_KEY, *COUNT_COLUMNS], "left_anti"),
        METRIC_KEY,
    )

    report = update_features_incrementally(warehouse).report
    since = feed.notes["features_version"]
    until = warehouse.pool_features.version
    versions = {"from_version": since, "to_version": until}
    if since != until:
        audit_columns = {
            name: lit(value)
            for name, value in {"run_date": run_date, **versions}.items()
        }
        feed.append(
            feature_changes(warehouse, since).withColumns(audit_columns),
            features_version=until,
        )
    return versions | report


def run_nightly_batches(
    tables: Tables, warehouse: Warehouse, run_dates: Sequence[date]
) -> JobResult:
    """Collect each date's metrics in order and publish its `feature_changes` under its `run_date`.

    A new feed first backfills all earlier dates without publishing them. Rerunning a date appends
    any changes from late-arriving logs under later versions. The result contains all feed rows for
    these dates, with the feature table's `from_version` and `to_version`.
    """
    tables, feed = warehouse.laid_over(tables), warehouse.feature_changes
    if run_dates and not feed.version:
        _initialize_feed(tables, warehouse, min(run_dates))
    reports = {
        str(run_date): _run_nightly_batch(tables, warehouse, run_date)
        for run_date in sorted(set(run_dates))
    }
    return finish_job("nightly change feed", feed.read(reports), nights=reports)
