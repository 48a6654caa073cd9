"""Streaming aggregation of daily swap files into gap-filled daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from poolflow.operators.metrics import (
    COUNT_COLUMNS,
    FILE_DAY_KEY,
    aggregate_daily_files,
    fill_missing_dates,
)
from poolflow.sources.scratch import staged
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import month_partition_expr
from poolflow.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, start

TRANSACTIONS_SCHEMA = """
    swap_date date, pool_address string, tx_hash string, batch_id bigint, count bigint"""
METRICS_SCHEMA = (
    "pool_address string, swap_date date, tx_count bigint, unique_users bigint"
)


def _find_changed_days(stored_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return new or changed daily rows, including zero-count rows that fill a pool's date gaps."""
    by_day = recomputed_df.unionByName(stored_df).groupBy(*FILE_DAY_KEY)
    latest_df = by_day.max(*COUNT_COLUMNS).toDF(
        *stored_df.columns
    )  # Daily counts never decrease
    return fill_missing_dates(latest_df).join(stored_df, stored_df.columns, "left_anti")


def keep_file_metrics(
    tables: Tables, folder: str, pace: Pace = CATCH_UP_TRIGGER
) -> TableStream:
    """Maintain daily swap and transaction counts per pool from files arriving in any order."""
    spark = tables.spark
    month_partition = month_partition_expr("swap_date")
    tx_table = StoredTable(
        spark, f"{folder}/transactions", TRANSACTIONS_SCHEMA, month_partition
    )
    metrics_table = StoredTable(
        spark, f"{folder}/daily_metrics", METRICS_SCHEMA, month_partition
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate rows all count, so only the batch ID distinguishes a replay from new swaps.
        tx_counts_df = batch_df.groupBy(*FILE_DAY_KEY, "tx_hash").count()
        with staged(tx_counts_df.withColumn("batch_id", lit(batch_id))) as incoming_df:
            tx_table.insert_missing(incoming_df, ["batch_id", *FILE_DAY_KEY, "tx_hash"])
            pools_df = incoming_df.select("pool_address").distinct()
            recomputed_df = aggregate_daily_files(
                tx_table.read_matching(incoming_df, "swap_date"), "count"
            )
            changed_df = _find_changed_days(
                metrics_table.read().join(pools_df, "pool_address", "left_semi"),
                recomputed_df.join(pools_df, "pool_address", "left_semi"),
            )
            metrics_table.upsert(changed_df, FILE_DAY_KEY)

    stream_df = tables.stream("swap_files", pace.files_per_batch).dropna(
        subset=FILE_DAY_KEY
    )
    return start(stream_df, folder, update_metrics, pace, tx_table, metrics_table)
