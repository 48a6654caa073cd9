"""Jobs that update the warehouse from the raw logs."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from poolflow.chain import ALL_BLOCKS, BlockRange
from poolflow.days import utc_now
from poolflow.functions.numbers import zero_if_null
from poolflow.jobs.feature_table import update_features_incrementally, rebuild_features
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators import logs, metrics, pools
from poolflow.operators.blocks import get_block_range_for_days, expand_to_whole_days
from poolflow.operators.merging import merge
from poolflow.operators.metrics import COUNT_COLUMNS, METRIC_KEY
from poolflow.operators.running_features import TARGETS
from poolflow.session import run_concurrently
from poolflow.sources.scratch import materialize, materialize_with_metrics
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import QUARANTINE_PARTITION_BLOCKS, Warehouse


def _aggregate_pool_days(tables: Tables, blocks: BlockRange) -> DataFrame:
    """Aggregate metrics by pool, day and `outcome`, adding `is_saved` and `is_new` (pool) flags."""
    blocks = expand_to_whole_days(tables.block_headers, blocks)
    validated_logs = logs.validate_v3_logs(
        *tables.logs_and_headers(blocks), tables.config
    )
    counts = metrics.daily_metrics(validated_logs, "outcome")
    is_counted = col("outcome") == "counted"
    flags = {
        "is_new": is_counted & ~col("registered") & col("resolvable"),
        "is_saved": is_counted & (col("registered") | col("resolvable")),
    }
    enriched_counts = pools.with_registration(
        counts, tables.pools, tables.pool_contracts
    )
    return materialize(enriched_counts.withColumns(flags))


def _build_collection_report(pool_days: DataFrame) -> dict:
    is_counted = col("outcome") == "counted"
    pool_address = col("pool_address")

    def count_logs(outcome: str) -> Column:
        return zero_if_null(F.sum(when(col("outcome") == outcome, col("tx_count"))))

    summary = pool_days.agg(
        F.min(when(is_counted, col("start_block"))).alias("start_block"),
        F.max(when(is_counted, col("end_block"))).alias("end_block"),
        count_logs("counted").alias("swaps"),
        count_logs("malformed").alias("malformed_logs"),
        count_logs("undated").alias("swaps_without_header"),
        count_distinct(when(is_counted, pool_address)).alias("active_pools"),
        count_distinct(when(col("is_new"), pool_address)).alias("new_pools"),
        count_if("is_saved").alias("saved_metrics"),
        count_if(is_counted & ~col("is_saved")).alias("skipped_metrics"),
    )
    return summary.collect()[0].asDict()


def collect_daily_metrics(
    tables: Tables,
    warehouse: Warehouse,
    blocks: BlockRange = ALL_BLOCKS,
    run_time: datetime | None = None,
) -> JobResult:
    """Count swaps and users per pool and day, register new pools, and upsert the metrics.

    A new warehouse is seeded from the `pools` and `daily_metrics` input tables. New counts
    overwrite stored ones, so the block range is expanded to whole days. Pools are written before
    their metrics, so a failure in between leaves no orphaned metrics and a retry completes the run.

    The result contains the stored metrics after the run, each with its merge `action`.
    """
    tables = warehouse.laid_over(tables)
    run_time = run_time or utc_now()
    tasks = [
        partial(_aggregate_pool_days, tables, blocks),
        partial(warehouse.pools.create_if_absent, tables.pools),
        partial(warehouse.daily_metrics.create_if_absent, tables.daily_metrics),
    ]
    pool_days, *_ = run_concurrently(tables.spark, tasks)
    report = _build_collection_report(pool_days)

    if report["new_pools"]:
        new_contracts = tables.pool_contracts.join(
            pool_days.filter("is_new"), "pool_address", "left_semi"
        )
        classified_pools = pools.classify_pools(
            new_contracts, tables.token_contracts, tables.config
        )
        warehouse.pools.append(pools.to_stored_pool_rows(classified_pools, run_time))
    metric_updates = pool_days.filter("is_saved").select(*METRIC_KEY, *COUNT_COLUMNS)
    if report["saved_metrics"]:
        warehouse.daily_metrics.upsert(
            metric_updates.withColumn("updated_at", lit(run_time)), METRIC_KEY
        )

    merged_metrics = merge(
        tables.daily_metrics.select(metric_updates.columns),
        metric_updates,
        METRIC_KEY,
        COUNT_COLUMNS,
    )
    return finish_job("daily collection", merged_metrics, **report)


def record_runs(tables: Tables, warehouse: Warehouse) -> JobResult:
    """Upsert one run ledger row for each day covered by the logs."""
    swaps = logs.get_dated_v3_swaps(
        tables.raw_logs, tables.block_headers, tables.config
    )
    ledger, report = materialize_with_metrics(
        metrics.build_run_ledger(swaps, tables.pools, tables.pool_contracts),
        days=count("*"),
    )
    warehouse.collection_runs.upsert(ledger, ["run_date"])
    return finish_job("run ledger", ledger, **report)


def quarantine_logs(
    tables: Tables, warehouse: Warehouse, blocks: BlockRange = ALL_BLOCKS
) -> JobResult:
    """Write rejected swap logs to the quarantine table in raw form, with the rejection reason.

    The block range is revalidated on each run, so a log is removed from quarantine once its block
    header arrives. Only partitions that overlap the range are rewritten.
    """
    rejected_logs = logs.get_rejected_v3_logs(
        *tables.logs_and_headers(blocks), tables.config
    )
    first_partition, last_partition = (
        block // QUARANTINE_PARTITION_BLOCKS for block in (blocks.first, blocks.last)
    )
    affected_partitions = [
        name
        for name in warehouse.quarantine.folders()
        if first_partition <= int(name) <= last_partition
    ]
    out_of_range_logs = warehouse.quarantine.read(affected_partitions).filter(
        ~blocks.holds()
    )
    warehouse.quarantine.replace(
        out_of_range_logs.unionByName(rejected_logs), affected_partitions
    )
    quarantined_logs = warehouse.quarantine.read()
    reason_counts = dict(quarantined_logs.groupBy("reason").count().collect())
    return finish_job(
        "quarantine", quarantined_logs.drop("topics", "payload"), reasons=reason_counts
    )


def compute_known_pool_metrics(tables: Tables, blocks: BlockRange) -> DataFrame:
    """Compute daily metrics for registered pools within a block range, ready to upsert."""
    swaps = logs.get_dated_v3_swaps(
        *tables.logs_and_headers(blocks), tables.config, *logs.SWAP_USER_COLUMNS
    )
    counts = metrics.daily_metrics(swaps).join(
        tables.pools, "pool_address", "left_semi"
    )
    return counts.select(
        *METRIC_KEY, *COUNT_COLUMNS, lit(utc_now()).alias("updated_at")
    )


def refresh_features(
    tables: Tables, warehouse: Warehouse, blocks: BlockRange = ALL_BLOCKS
) -> JobResult:
    """Recompute metrics for the days a block range overlaps and update the affected feature rows.

    The new counts are upserted into the metrics table, the single source of truth for history. Any
    other changes to that table since the last refresh are also applied, so the feature table always
    matches a full rebuild. The result contains each changed pool's features from its earliest
    changed date onward.
    """
    tables = warehouse.laid_over(tables)
    counts = compute_known_pool_metrics(
        tables, expand_to_whole_days(tables.block_headers, blocks)
    )

    def initialize_tables() -> None:
        warehouse.daily_metrics.create_if_absent(tables.daily_metrics)
        if not warehouse.pool_features.version:
            rebuild_features(warehouse)

    recomputed_metrics, _ = run_concurrently(
        tables.spark, [partial(materialize, counts), initialize_tables]
    )
    warehouse.daily_metrics.upsert(recomputed_metrics, METRIC_KEY)
    features, report = update_features_incrementally(warehouse, recomputed_metrics)
    return finish_job(
        "feature refresh",
        features.drop(*TARGETS),
        refreshed_rows=features.count(),
        **report
    )


def reconcile_metrics(tables: Tables) -> DataFrame:
    """Compare stored counts with recomputed ones, reading only the logs for the stored dates."""
    stored_days = tables.daily_metrics.select("metric_date").distinct()
    blocks = get_block_range_for_days(tables.block_headers, stored_days)
    swaps = logs.get_dated_v3_swaps(*tables.logs_and_headers(blocks), tables.config)
    return metrics.reconcile(
        tables.daily_metrics, materialize(metrics.compute_daily_counts(swaps))
    )
