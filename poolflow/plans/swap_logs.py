"""Queries on raw logs and block headers."""

from pyspark.sql import DataFrame, SparkSession

from poolflow.chain import trailing_blocks
from poolflow.jobs.backfill import BACKFILL_DAYS
from poolflow.operators import (
    blocks,
    cohorts,
    logs,
    metrics,
    pools,
    reports,
    sketches,
    token_flows,
)
from poolflow.sources.tables import Tables

FETCH_BATCH_BLOCKS = 2000


def _load_dated_swaps(tables: Tables, *fields: str) -> DataFrame:
    return logs.get_dated_v3_swaps(
        tables.raw_logs, tables.block_headers, tables.config, *fields
    )


def _load_recent_logs(tables: Tables, days: int) -> DataFrame:
    recent_blocks = trailing_blocks(blocks.get_chain_head(tables.block_headers), days)
    return tables.raw_logs.filter(recent_blocks.holds())


def decode_v3_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated V3 swaps with exact 256-bit amounts and block timestamps."""
    tables = Tables(spark, data_dir)
    swaps = logs.get_v3_swaps(tables.raw_logs, tables.config, *logs.SWAP_FIELDS)
    return logs.with_decimal_strings(
        blocks.with_block_time(swaps, tables.block_headers)
    ).select(
        *logs.LOG_KEY, "block_number", "block_time", "pool_address", *logs.SWAP_FIELDS
    )


def pool_swap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price pool's undecoded swap logs from the last 30 days."""
    tables = Tables(spark, data_dir)
    recent_blocks = trailing_blocks(
        blocks.get_chain_head(tables.block_headers), BACKFILL_DAYS
    )
    return logs.get_pool_swap_events(
        tables.raw_logs, tables.config, tables.config.price_pool, recent_blocks
    )


def busiest_pools_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pools by swap log count in the last 24 hours, with overall totals."""
    tables = Tables(spark, data_dir)
    return reports.busiest_pools(
        logs.get_v3_swap_logs(_load_recent_logs(tables, 1), tables.config), 5
    )


def day_block_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first block and the drift of the 12-second block time estimate from it."""
    return blocks.build_day_block_index(Tables(spark, data_dir).block_headers)


def block_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches of a 30-day backfill with their swap counts, to identify empty batches."""
    tables = Tables(spark, data_dir)
    recent_blocks = trailing_blocks(
        blocks.get_chain_head(tables.block_headers), BACKFILL_DAYS
    )
    swaps = logs.get_v3_swaps(tables.raw_logs, tables.config)
    return blocks.build_batch_plan(swaps, recent_blocks, FETCH_BATCH_BLOCKS)


def discover_stablecoin_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools created for stablecoin pairs, plus the watched pools."""
    tables = Tables(spark, data_dir)
    return pools.discover_stablecoin_pools(tables.raw_logs, tables.config)


def unregistered_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools that have swaps but are not stored yet, flagging those that can be classified."""
    tables = Tables(spark, data_dir)
    swaps = logs.get_v3_swaps(tables.raw_logs, tables.config)
    return pools.find_unregistered_pools(swaps, tables.pools, tables.pool_contracts)


def daily_pool_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact volume of both tokens per pool and day, in raw token units."""
    return metrics.compute_daily_volume(
        _load_dated_swaps(Tables(spark, data_dir), "amount0", "amount1")
    )


def daily_token_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the exact amounts traders sold and bought per token and day, across protocols."""
    tables = Tables(spark, data_dir)
    legs = token_flows.extract_swap_legs(
        tables.raw_logs, tables.block_headers, tables.config
    )
    return token_flows.aggregate_daily_token_flows(
        legs, tables.pool_contracts, tables.token_contracts
    )


def pool_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each pool's weekly cohorts of new users."""
    return cohorts.compute_user_retention(
        _load_dated_swaps(Tables(spark, data_dir), *logs.SWAP_USER_COLUMNS)
    )


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct users, per pool and across all pools."""
    return sketches.estimate_monthly_users(
        _load_dated_swaps(Tables(spark, data_dir), *logs.SWAP_USER_COLUMNS)
    )


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling weekly distinct users per pool; daily distinct counts are not additive."""
    return sketches.estimate_rolling_weekly_users(
        _load_dated_swaps(Tables(spark, data_dir), *logs.SWAP_USER_COLUMNS)
    )
