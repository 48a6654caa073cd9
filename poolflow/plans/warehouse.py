"""Queries that maintain and audit the warehouse. Each uses its own new, isolated warehouse."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolflow.chain import BLOCKS_PER_DAY, BlockRange
from poolflow.functions.numbers import zero_if_null
from poolflow.jobs import (
    change_feed,
    collection,
    sql_warehouse,
    storage_upkeep,
    swap_table,
)
from poolflow.jobs import pools as pool_jobs
from poolflow.jobs.swap_lookup import look_up_swaps
from poolflow.operators import blocks, constraints, logs
from poolflow.sources.scratch import materialize, new_run_folder
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import SWAP_KEY, Warehouse

CHANGE_FEED_DAYS = 7
LOOKUP_WEEK = datetime(2024, 12, 1, tzinfo=UTC), datetime(2024, 12, 8, tzinfo=UTC)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, "warehouse"))


def daily_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logs into the daily metrics table and return the updated table."""
    return collection.collect_daily_metrics(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def collection_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run ledger: block range, swaps, and active, new and skipped pools."""
    return collection.record_runs(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def rejected_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the swap logs that collection skips and return them with rejection reasons."""
    return collection.quarantine_logs(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts from the logs into the stored metrics and return the changed feature rows."""
    return collection.refresh_features(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def nightly_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted or updated by each of the last seven nightly batches."""
    tables = Tables(spark, data_dir)
    batch_dates = change_feed.get_latest_swap_days(tables, CHANGE_FEED_DAYS)
    feed = change_feed.run_nightly_batches(
        tables, _create_warehouse(spark), batch_dates
    )
    return feed.rows.drop("from_version", "to_version")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analyst SQL tables and summarize the loaded and quarantined rows per pool."""
    warehouse_dir = new_run_folder(spark, "warehouse")
    database = f"analytics_{uuid.uuid4().hex}"
    catalog = sql_warehouse.get_sql_tables(spark, warehouse_dir, database)
    return sql_warehouse.load_warehouse(Tables(spark, data_dir), catalog).rows


def indexed_swap_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored swaps by the logs' keys, by watched pool, for the last day and for a week."""
    tables = Tables(spark, data_dir)
    swaps_table = _create_warehouse(spark).swaps
    swaps_table.create_if_absent(tables.stored_swaps)
    swap_keys = materialize(
        logs.decode_v3(tables.raw_logs, tables.config).select(SWAP_KEY)
    )
    max_block = tables.stored_swaps.agg(zero_if_null(F.max("block_number"))).collect()[
        0
    ][0]
    last_day_blocks = BlockRange(max_block - BLOCKS_PER_DAY, max_block)
    return look_up_swaps(
        swaps_table,
        swap_keys,
        tables.config.watched_pools,
        last_day_blocks,
        LOOKUP_WEEK,
    ).rows


def upsert_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every resolvable pool into the pool table and return the updated table."""
    return pool_jobs.upsert_pools(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def load_stored_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load swaps from the logs into the swap table and return the updated table."""
    return swap_table.load_swaps(Tables(spark, data_dir), _create_warehouse(spark)).rows


def swap_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire swaps more than 90 days older than the latest swap and return the remaining rows."""
    swaps = Tables(spark, data_dir).stored_swaps
    warehouse = _create_warehouse(spark)
    warehouse.swaps.create_if_absent(swaps)
    return swap_table.expire_swaps(warehouse, blocks.get_latest_block_time(swaps)).rows


def swap_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live and dead rows on disk per month after a run expires an earlier run's swaps."""
    swaps = Tables(spark, data_dir).stored_swaps
    warehouse_dir = new_run_folder(spark, "warehouse")
    Warehouse(spark, warehouse_dir).swaps.create_if_absent(swaps)
    swap_table.expire_swaps(
        Warehouse(spark, warehouse_dir), blocks.get_latest_block_time(swaps)
    )
    return storage_upkeep.storage_report(spark, warehouse_dir).drop(
        "folder_count", "bytes"
    )


def swap_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and expire swaps month by month, reporting the effect on the table and its files."""
    return swap_table.maintain_swap_table(
        Tables(spark, data_dir), _create_warehouse(spark)
    ).rows


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily counts against the logs to find missing and stale rows."""
    return collection.reconcile_metrics(Tables(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored and incoming rows that violate each warehouse constraint."""
    return constraints.constraint_report(Tables(spark, data_dir))
