"""Aggregation of swaps into daily pool metrics.

These operators aggregate on the map side before shuffling by pool, so even a pool with a third of
all swaps causes no skew. The output has at most one row per pool and calendar day, which makes
downstream windows partitioned by pool safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from poolflow.functions import words
from poolflow.functions.numbers import zero_if_null
from poolflow.operators.pools import with_registration
from poolflow.session import get_shuffle_partitions

METRIC_KEY = ("pool_address", "metric_date")
FILE_DAY_KEY = ("pool_address", "swap_date")
COUNT_COLUMNS = ("tx_count", "unique_users")


def compute_daily_counts(swaps: DataFrame) -> DataFrame:
    """Count swaps per pool and day."""
    return swaps.groupBy(*METRIC_KEY).agg(count("*").alias("tx_count"))


def explode_swap_users(swaps: DataFrame) -> DataFrame:
    """Explode each swap into two rows, with the sender and the recipient as `user`."""
    users = posexplode(array("sender", "recipient")).alias("role", "user")
    return swaps.select("*", users)


def swap_count() -> Column:
    """Return an aggregate expression that counts swaps in `explode_swap_users` output."""
    return count_if(col("role") == 0)


def daily_metrics(swaps: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute swap count, unique users (senders or recipients) and block range per pool and day."""
    users = explode_swap_users(swaps)
    return users.groupBy(*METRIC_KEY, *extra_keys).agg(
        swap_count().alias("tx_count"),
        count_distinct("user").alias("unique_users"),
        F.min("block_number").alias("start_block"),
        F.max("block_number").alias("end_block"),
    )


def compute_daily_volume(swaps: DataFrame) -> DataFrame:
    """Compute swap count and token volumes per pool and day.

    Each volume is the exact sum of the absolute amounts, returned as a decimal string.
    """
    totals = swaps.groupBy(*METRIC_KEY).agg(
        count("*").alias("tx_count"),
        words.absolute_sum(col("amount0")).alias("volume_token0"),
        words.absolute_sum(col("amount1")).alias("volume_token1"),
    )
    volume_columns = ("volume_token0", "volume_token1")
    return totals.withColumns(
        {column: words.to_decimal_text(col(column)) for column in volume_columns}
    )


def aggregate_daily_files(
    swap_files: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count rows and distinct transactions per pool and day in the daily files.

    The files have no user columns, so distinct transactions are a proxy for `unique_users`. The
    optional `weight` column gives the number of identical rows that each row represents.
    """
    row_count = F.sum(weight) if weight else count("*")
    return (
        swap_files.dropna(subset=FILE_DAY_KEY)
        .groupBy(*FILE_DAY_KEY)
        .agg(
            row_count.alias("tx_count"), count_distinct("tx_hash").alias("unique_users")
        )
    )


def fill_missing_dates(active_days: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing date between a pool's first and last active day.

    Each active day is exploded into the dates up to the next one. This avoids a calendar join,
    and downstream windows partitioned by pool need no extra shuffle.
    """
    day = col("swap_date")
    next_day = lead(day).over(Window.partitionBy("pool_address").orderBy(day))
    # An explicit partition count stops AQE from coalescing partitions before the gaps are filled.
    return (
        active_days.repartition(
            get_shuffle_partitions(active_days.sparkSession), "pool_address"
        )
        .withColumn("_until", coalesce(date_sub(next_day, 1), day))
        .select("*", posexplode(sequence(day, "_until")).alias("_gap", "_day"))
        .select(
            "pool_address",
            col("_day").alias("swap_date"),
            *(
                when(col("_gap") == 0, col(c)).otherwise(0).alias(c)
                for c in COUNT_COLUMNS
            ),
        )
    )


def build_gap_free_days(swap_files: DataFrame) -> DataFrame:
    """Aggregate the daily files to one row per pool and date from its first to its last swap."""
    return fill_missing_dates(aggregate_daily_files(swap_files))


def build_run_ledger(
    swaps: DataFrame, pools: DataFrame, pool_contracts: DataFrame
) -> DataFrame:
    """Build one run ledger row per day, as if the days had been ingested chronologically."""
    pool_days = swaps.groupBy(*METRIC_KEY).agg(
        count("*").alias("swaps"),
        F.min("block_number").alias("start_block"),
        F.max("block_number").alias("end_block"),
    )
    first_day = F.min("metric_date").over(Window.partitionBy("pool_address"))
    flagged_days = pool_days.withColumn("is_debut", col("metric_date") == first_day)
    is_unregistered = ~col("registered")
    is_resolvable = col("resolvable")
    return (
        with_registration(flagged_days, pools, pool_contracts)
        .groupBy(col("metric_date").alias("run_date"))
        .agg(
            F.min("start_block").alias("start_block"),
            F.max("end_block").alias("end_block"),
            F.sum("swaps").alias("transactions_collected"),
            count("*").alias("pools_active"),
            count_if(is_unregistered & is_resolvable & col("is_debut")).alias(
                "pools_new"
            ),
            count_if(is_unregistered & ~is_resolvable).alias("pools_skipped"),
            avg("swaps").alias("avg_tx_per_pool"),
        )
        .withColumn("status", lit("completed"))
    )


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare stored and recomputed swap counts per pool for the dates present in both inputs."""
    # Safe to broadcast: there is only one row per calendar day.
    common_dates = broadcast(
        stored.select("metric_date").intersect(recomputed.select("metric_date"))
    )

    def select_counts(counts: DataFrame, alias: str) -> DataFrame:
        return counts.join(common_dates, "metric_date").select(
            *METRIC_KEY, col("tx_count").alias(alias)
        )

    stored_count = col("stored_tx_count")
    log_count = col("log_tx_count")
    status = (
        when(log_count.isNull(), "only_stored")
        .when(stored_count.isNull(), "only_logs")
        .when(stored_count == log_count, "match")
        .otherwise("differs")
    )
    return (
        select_counts(stored, "stored_tx_count")
        .join(select_counts(recomputed, "log_tx_count"), list(METRIC_KEY), "full")
        .withColumns(
            {
                "difference": zero_if_null(log_count) - zero_if_null(stored_count),
                "status": status,
            }
        )
    )
