"""Disk usage and cleanup candidates for the stored tables of a warehouse, route state or stream.

A downstream table updates incrementally by comparing the source version it last consumed with the
current one. The consumed version's folders are therefore retained, however long ago they were
superseded.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from poolflow.sources.storage import Storage
from poolflow.sources.stored_table import StoredTable, discover_tables
from poolflow.sources.tables import create_empty_df, create_local_df

# Source table -> (downstream table that reads its changes, `notes` key of the consumed version).
DOWNSTREAM_TABLES = {
    "daily_metrics": ("pool_features", "metrics_version"),
    "pool_features": ("feature_changes", "features_version"),
}

REPORT_SCHEMA = """
    table_name string, partition_name string, state string, folder_count bigint, row_count bigint,
    bytes bigint"""


def _iter_tables_with_consumed_version(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, StoredTable, int]]:
    tables = discover_tables(spark, folder)
    for name, table in tables.items():
        downstream, version_key = DOWNSTREAM_TABLES.get(name, (None, None))
        yield name, table, (
            tables[downstream].notes.get(version_key, 0) if downstream in tables else 0
        )


def superseded_folders(
    spark: SparkSession, folder: str, grace_period: timedelta = timedelta(0)
) -> DataFrame:
    """List the folders that are safe to delete if no job or reader runs longer than `grace_period`."""
    storage = Storage(spark)
    removable_folders = [
        (name, path, storage.size_of(path))
        for name, table, consumed_version in _iter_tables_with_consumed_version(
            spark, folder
        )
        for path in table.superseded_folders(grace_period, consumed_version)
    ]
    return create_local_df(
        spark,
        removable_folders,
        "table_name string, superseded_folder string, bytes bigint",
    )


def storage_report(
    spark: SparkSession, folder: str, grace_period: timedelta = timedelta(0)
) -> DataFrame:
    """Report folder, row and byte counts on disk by table, partition and `state`, excluding indexes.

    The state is 'live' (in the current version), 'awaited' (needed by a downstream table), 'recent'
    (within the grace period) or 'dead' (listed by `superseded_folders`). No data columns are read.
    """
    aggregations = count("*"), F.sum("row_count"), F.sum("bytes")
    grouped_reports = (
        table.folder_report(grace_period, consumed_version).groupBy(
            lit(name), "partition_name", "state"
        )
        for name, table, consumed_version in _iter_tables_with_consumed_version(
            spark, folder
        )
    )
    summaries = (report.agg(*aggregations) for report in grouped_reports)
    return reduce(DataFrame.union, summaries, create_empty_df(spark, REPORT_SCHEMA))
