"""Incremental maintenance of the feature table, with the same result as a full rebuild.

The feature table records the last metrics version it processed. Applying the metrics change feed
from that version brings it up to date, regardless of how many refreshes were skipped or failed.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from poolflow.errors import NotFoundError
from poolflow.operators.features import get_latest_rows
from poolflow.operators.metrics import METRIC_KEY
from poolflow.operators.running_features import (
    TAIL_ROWS,
    merge_changes_into_tails,
    with_zero_offsets,
    compute_running_features,
    with_change_impact_flags,
)
from poolflow.sources.scratch import materialize, observe_metrics, staged
from poolflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class FeatureRefresh(NamedTuple):
    """Each changed pool's feature `rows` from its earliest change onward, plus a run `report`."""

    rows: DataFrame
    report: dict


def _sync_tails(warehouse: Warehouse, metrics_version: int) -> None:
    """Rebuild the tails (each pool's latest feature rows) if stale after a rebuild or failure."""
    if warehouse.feature_tails.notes.get("metrics_version") != metrics_version:
        tails = get_latest_rows(warehouse.pool_features.read(), TAIL_ROWS)
        warehouse.feature_tails.replace(tails, metrics_version=metrics_version)


def rebuild_features(warehouse: Warehouse) -> FeatureRefresh:
    """Recompute the entire feature table from the stored metrics."""
    metrics = warehouse.daily_metrics
    features = compute_running_features(with_zero_offsets(metrics.read()))
    warehouse.pool_features.replace(features, metrics_version=metrics.version)
    _sync_tails(warehouse, metrics.version)
    return FeatureRefresh(warehouse.pool_features.read(), {"rebuilt": True})


def update_features_incrementally(
    warehouse: Warehouse, recomputed_metrics: DataFrame | None = None
) -> FeatureRefresh:
    """Apply metric changes to the feature table, always treating `recomputed_metrics` as changed.

    Reads only the changed metrics partitions and the pools' tails, plus the full history of any
    pool with a change that predates its tail. Falls back to a full rebuild if the table is new,
    metrics were deleted, or the last processed metrics version has been vacuumed.
    """
    metrics = warehouse.daily_metrics
    feature_table = warehouse.pool_features
    if not (processed_version := feature_table.notes.get("metrics_version")):
        return rebuild_features(warehouse)
    try:
        changes = metrics.changes(METRIC_KEY, ["tx_count"], processed_version).filter(
            "change != 'before'"
        )
    except NotFoundError as error:
        log.warning("rebuilding the features: %s", error)
        return rebuild_features(warehouse)
    if recomputed_metrics is not None:
        unchanged_metrics = recomputed_metrics.join(
            changes, list(METRIC_KEY), "left_anti"
        )
        changes = changes.union(
            unchanged_metrics.select(*METRIC_KEY, lit("after"), "tx_count")
        )

    _sync_tails(warehouse, processed_version)
    is_first_change = col("metric_date") == col("first_change")
    tails, observation = observe_metrics(
        merge_changes_into_tails(warehouse.feature_tails.read(), changes),
        changed_pools=count_if(is_first_change),
        pools_read_whole=count_if(is_first_change & col("too_deep")),
        deleted_metrics=count_if(col("change") == "delete"),
    )
    with staged(tails) as tails:
        if observation.get["deleted_metrics"]:
            return rebuild_features(warehouse)
        counts = tails.filter("NOT too_deep").drop("change", "too_deep")
        if observation.get["pools_read_whole"]:
            full_history_pools = tails.filter(is_first_change & col("too_deep")).select(
                "pool_address", "first_change"
            )
            histories = with_zero_offsets(
                metrics.read().join(full_history_pools, "pool_address")
            )
            counts = counts.union(histories.select(counts.columns))
        features = materialize(
            with_change_impact_flags(compute_running_features(counts))
        )

    commit_metadata = {"metrics_version": metrics.version}
    feature_table.upsert(features.filter("affects"), METRIC_KEY, **commit_metadata)
    warehouse.feature_tails.upsert(
        features.filter("in_tail"), ["pool_address"], **commit_metadata
    )
    changed_features = features.filter("metric_date >= first_change").select(
        feature_table.read(()).columns
    )
    return FeatureRefresh(changed_features, {"rebuilt": False, **observation.get})
