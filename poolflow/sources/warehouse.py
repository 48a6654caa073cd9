"""The warehouse tables maintained by the batch jobs."""

from pyspark.sql import SparkSession

from poolflow.chain import BLOCKS_PER_DAY
from poolflow.sources.indexed_table import IndexedTable, IndexSpec
from poolflow.sources.schemas import INPUT_SCHEMAS
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables

COLLECTION_RUNS_SCHEMA = """
    run_date date, start_block bigint, end_block bigint, transactions_collected bigint,
    pools_active bigint, pools_new bigint, pools_skipped bigint, avg_tx_per_pool double,
    status string"""

QUARANTINE_SCHEMA = """
    tx_hash string, log_index int, block_number bigint, pool_address string, reason string,
    topics array<string>, payload string"""
QUARANTINE_PARTITION_BLOCKS = 7 * BLOCKS_PER_DAY

POOL_FEATURES_SCHEMA = """
    pool_address string, metric_date date, tx_count bigint, tx_count_7d_avg double,
    tx_count_7d_std double, tx_count_cumulative bigint, days_since_start int,
    tx_growth_rate double, target_tx_3d_ahead bigint, target_tx_7d_ahead bigint"""
FEATURE_TAILS_SCHEMA = """
    pool_address string, metric_date date, tx_count bigint, tx_count_cumulative bigint,
    days_since_start int"""
FEATURE_CHANGES_SCHEMA = """
    run_date date, pool_address string, metric_date date, change string, tx_count bigint,
    tx_count_cumulative bigint, target_tx_3d_ahead bigint, target_tx_7d_ahead bigint,
    from_version bigint, to_version bigint"""

SWAP_KEY = ["tx_hash", "pool_address"]
# Cluster each month's swaps into eight hash buckets by pool, then by day and pool. A short range
# then reads only its days' files, and a pool at most one file per day, unless it fills several.
SWAP_INDEXES = IndexSpec(
    keys={"key": SWAP_KEY, "pool": ["pool_address"]},
    ranges=["block_number", "block_time"],
    clustering=[
        "pmod(xxhash64(pool_address), 8)",
        f"block_number div {BLOCKS_PER_DAY}",
        "pool_address",
        "tx_hash",
    ],
)


def month_partition_expr(date_expression: str) -> str:
    """Return a SQL expression that partitions a stored table by the month of a date."""
    return f"trunc({date_expression}, 'month')"


class Warehouse:
    """The stored tables under one root folder. Each is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        metric_month = month_partition_expr("metric_date")
        block_month = month_partition_expr(
            "date_from_unix_date(int(unix_seconds(block_time) div 86400))"
        )
        self.pools = StoredTable(spark, f"{root}/pools", INPUT_SCHEMAS["pools"])
        self.daily_metrics = StoredTable(
            spark, f"{root}/daily_metrics", INPUT_SCHEMAS["daily_metrics"], metric_month
        )
        self.swaps = IndexedTable(
            spark,
            f"{root}/swaps",
            INPUT_SCHEMAS["stored_swaps"],
            block_month,
            SWAP_INDEXES,
        )
        self.pool_features = StoredTable(
            spark, f"{root}/pool_features", POOL_FEATURES_SCHEMA, metric_month
        )
        self.feature_tails = StoredTable(
            spark, f"{root}/feature_tails", FEATURE_TAILS_SCHEMA
        )
        self.feature_changes = StoredTable(
            spark, f"{root}/feature_changes", FEATURE_CHANGES_SCHEMA, "run_date"
        )
        self.collection_runs = StoredTable(
            spark, f"{root}/collection_runs", COLLECTION_RUNS_SCHEMA
        )
        block_week = f"block_number div {QUARANTINE_PARTITION_BLOCKS}"
        self.quarantine = StoredTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, block_week
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return all tables keyed by name."""
        return dict(vars(self))

    def laid_over(self, input_tables: Tables) -> Tables:
        """Return the input tables, overridden by their warehouse counterparts where those exist."""
        overrides = {
            "pools": self.pools,
            "daily_metrics": self.daily_metrics,
            "stored_swaps": self.swaps,
        }
        return input_tables.replacing(
            **{name: t.read() for name, t in overrides.items() if t.version}
        )

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
