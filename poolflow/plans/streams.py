"""Queries that run a stream until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from poolflow.sources.scratch import new_run_folder
from poolflow.sources.tables import Tables
from poolflow.streaming import route_lines, swap_files, swap_logs


def _prepare_run(spark: SparkSession, data_dir: str) -> tuple[Tables, str]:
    return Tables(spark, data_dir), new_run_folder(spark, "stream")


def stream_swap_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the swaps in a stream of overlapping fetches."""
    return swap_logs.land_swaps(*_prepare_run(spark, data_dir)).result()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily swap and user counts per pool, handling late and duplicate logs."""
    return swap_logs.keep_daily_metrics(*_prepare_run(spark, data_dir)).result()


def stream_new_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and classify unregistered pools in a log stream, recording their first block."""
    new_pools = swap_logs.detect_new_pools(*_prepare_run(spark, data_dir)).result()
    return new_pools.select(
        "pool_address",
        "first_block",
        "token0_symbol",
        "token1_symbol",
        "fee_tier",
        "pool_type",
    )


def stream_pool_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pool's latest price, tick and liquidity from a log stream."""
    return swap_logs.keep_pool_state(*_prepare_run(spark, data_dir)).result()


def stream_swap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily metrics per stablecoin pool from a stream of swap files."""
    return swap_files.keep_file_metrics(*_prepare_run(spark, data_dir)).result()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routed swaps per pool in a route line stream, using one-day windows sliding hourly."""
    return route_lines.keep_sliding_activity(*_prepare_run(spark, data_dir)).result()


def stream_token_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token graph for the trailing week from a stream of route lines."""
    return route_lines.keep_token_graph(*_prepare_run(spark, data_dir)).result()
