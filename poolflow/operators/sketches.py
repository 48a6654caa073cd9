"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from poolflow.functions.dates import month_of
from poolflow.operators.features import pool_date_range_window
from poolflow.operators.metrics import METRIC_KEY, swap_count, explode_swap_users
from poolflow.operators.route_log import frames_covering_age, max_block_subquery
from poolflow.operators.token_graph import THRESHOLD_PERCENT

# 2^13 registers give a standard error of 1.2%.
USER_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"median_tx": 0.5, "p90_tx": 0.9, "p99_tx": 0.99}
# Tracking this many contracts keeps each count's error within 0.1% of the total line count.
MAX_TRACKED_CONTRACTS = 4096
COUNT_ERROR_PERCENT = 0.1


def _build_user_sketches(swaps: DataFrame, *keys: str) -> DataFrame:
    return (
        explode_swap_users(swaps)
        .groupBy(*keys)
        .agg(
            swap_count().alias("tx_count"),
            hll_sketch_agg("user", USER_SKETCH_BITS).alias("users"),
        )
    )


def estimate_monthly_users(swaps: DataFrame) -> DataFrame:
    """Count swaps and estimate distinct users per pool and month, with totals under pool 'all'."""
    swaps_with_period = swaps.withColumn("period", month_of(col("metric_date")))
    # Merge the per-pool sketches into the total so that no swap is hashed twice.
    return (
        _build_user_sketches(swaps_with_period, "pool_address", "period")
        .rollup("period", "pool_address")
        .agg(F.sum("tx_count").alias("tx_count"), hll_union_agg("users").alias("users"))
        .dropna(subset="period")
        .select(
            coalesce("pool_address", lit("all")).alias("pool_address"),
            "period",
            "tx_count",
            hll_sketch_estimate("users").alias("approx_users"),
        )
    )


def estimate_rolling_weekly_users(swaps: DataFrame) -> DataFrame:
    """Count swaps and estimate users per pool and active day over the trailing 7 calendar days."""
    week_window = pool_date_range_window(-6, 0)
    return _build_user_sketches(swaps, *METRIC_KEY).select(
        *METRIC_KEY,
        F.sum("tx_count").over(week_window).alias("tx_count_7d"),
        hll_sketch_estimate(hll_union_agg("users").over(week_window)).alias(
            "approx_users_7d"
        ),
    )


def estimate_activity_quantiles(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the mean and approximate quantiles of daily swap counts per pool type and month."""
    estimates = percentile_approx(
        "tx_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        metrics.join(pools, "pool_address")
        .groupBy("pool_type", month_of(col("metric_date")).alias("period"))
        .agg(
            count("*").alias("pool_days"),
            avg("tx_count").alias("mean_tx"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_contracts(parsed_lines: DataFrame) -> DataFrame:
    """Find contracts that may reach the token graph threshold per frame, with approximate counts.

    Only one sketch per frame and task is shuffled, regardless of the number of contracts.
    """
    min_percent = THRESHOLD_PERCENT - COUNT_ERROR_PERCENT
    max_candidates = int(100 / (min_percent - COUNT_ERROR_PERCENT))
    top_contracts = call_function(
        "approx_top_k", col("contract"), lit(max_candidates), lit(MAX_TRACKED_CONTRACTS)
    )
    contract_lines = parsed_lines.filter(col("contract") != "")
    return (
        contract_lines.select(
            "contract",
            (max_block_subquery(contract_lines) - col("block_number")).alias("age"),
        )
        .select("contract", explode(frames_covering_age(col("age"))).alias("frame"))
        .groupBy("frame")
        .agg(count("*").alias("frame_lines"), top_contracts.alias("heaviest"))
        .select(
            "frame", "frame_lines", inline("heaviest").alias("contract", "approx_count")
        )
        .filter(col("approx_count") * 100 >= col("frame_lines") * min_percent)
        .select("frame", "contract", "frame_lines", "approx_count")
    )
