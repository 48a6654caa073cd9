"""Queries on pool metadata, reserves, prices and fee yield."""

from pyspark.sql import DataFrame, SparkSession

from poolflow.chain import trailing_blocks
from poolflow.jobs.backfill import BACKFILL_DAYS
from poolflow.jobs.pools import (
    classify_listed_pools,
    list_active_pools,
    snapshot_pool_states,
)
from poolflow.operators import pools, reports, valuation
from poolflow.operators.blocks import get_chain_head
from poolflow.operators.logs import get_dated_v3_swaps, get_v3_swaps
from poolflow.sources.scratch import new_run_folder
from poolflow.sources.tables import Tables

YIELD_DAYS = 30


def active_pool_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools with swaps in the last 30 days, used to build pool lists."""
    output_dir = new_run_folder(spark, "pools")
    return list_active_pools(Tables(spark, data_dir), output_dir, BACKFILL_DAYS).rows


def classify_pool_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens, symbols, fee and type of each listed pool."""
    tables = Tables(spark, data_dir)
    return classify_listed_pools(
        tables, tables.pool_list, new_run_folder(spark, "pools")
    ).rows


def pool_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the reserves, fee, price and total value locked (TVL) of each listed ETH pool."""
    tables = Tables(spark, data_dir)
    return snapshot_pool_states(
        tables, tables.pool_list, new_run_folder(spark, "pools")
    ).rows


def outdated_pool_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pool fields that differ from on-chain data. An upsert fixes only the symbols."""
    tables = Tables(spark, data_dir)
    classified_pools = pools.classify_pools(
        tables.pool_contracts, tables.token_contracts, tables.config
    )
    return pools.find_outdated_fields(tables.pools, classified_pools)


def pool_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of stored pools and pool-days by pool type."""
    tables = Tables(spark, data_dir)
    return reports.compute_pool_type_distribution(tables.pools, tables.daily_metrics)


def pool_tvl_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ETH pool's TVL in USD, using the ETH price from the price pool."""
    tables = Tables(spark, data_dir)
    eth_price = valuation.get_eth_price(
        tables.pool_contracts, tables.token_contracts, tables.config
    )
    return valuation.compute_tvl_usd(tables.pool_contracts, tables.config, eth_price)


def daily_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ETH pool's daily volume in ETH, and in USD at the price as of each swap."""
    tables = Tables(spark, data_dir)
    chain_tables = (
        tables.raw_logs,
        tables.block_headers,
        tables.pool_contracts,
        tables.token_contracts,
    )
    return valuation.compute_daily_volume_usd(*chain_tables, tables.config)


def daily_pool_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's daily open, high, low, close and volume-weighted average price."""
    tables = Tables(spark, data_dir)
    fields = "amount0", "sqrt_price_x96"
    swaps = get_dated_v3_swaps(
        tables.raw_logs, tables.block_headers, tables.config, *fields
    )
    return valuation.compute_daily_prices(
        swaps, tables.pool_contracts, tables.token_contracts
    )


def pool_fee_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each V3 ETH pool's annualised fee yield from the last 30 days."""
    tables = Tables(spark, data_dir)
    recent_blocks = trailing_blocks(get_chain_head(tables.block_headers), YIELD_DAYS)
    logs = tables.raw_logs.filter(recent_blocks.without_first().holds())
    swaps = get_v3_swaps(logs, tables.config, "amount0", "amount1")
    return valuation.compute_fee_yield(
        swaps, tables.pool_contracts, tables.config, YIELD_DAYS
    )


def token_prices_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ETH price of every token connected to WETH by a path of pools."""
    tables = Tables(spark, data_dir)
    return valuation.compute_token_prices(
        tables.pool_contracts, tables.token_contracts, tables.config
    )
