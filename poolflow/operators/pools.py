"""Resolution, classification, discovery and upserts for the pool dimension."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
)

from poolflow.chain import ChainConfig
from poolflow.functions.labels import is_stable_pair, pool_type
from poolflow.functions.prices import DEFAULT_DECIMALS
from poolflow.functions.text import UNKNOWN_SYMBOL, normalize_address, pair_name
from poolflow.operators.joins import Dimension, skew_aware_join
from poolflow.operators.logs import CHAIN_ORDER, decode_pool_creations
from poolflow.operators.merging import merge
from poolflow.sources.tables import create_local_df

POOL_COLUMNS = (
    "pool_address",
    "token0",
    "token1",
    "token0_symbol",
    "token1_symbol",
    "fee_tier",
    "pool_type",
)


def parse_requested_addresses(pool_list: DataFrame) -> DataFrame:
    """Return the `line_id` and normalized `pool_address` of each non-blank line in a pool list."""
    lines = pool_list.select(
        "line_id", normalize_address(col("line_text")).alias("pool_address")
    )
    return lines.filter(col("pool_address") != "")


def lookup_requested_pools(pool_list: DataFrame, pool_details: DataFrame) -> DataFrame:
    """Look up each listed address in `pool_details`, returning any match with its `line_id`."""
    joined = skew_aware_join(
        parse_requested_addresses(pool_list), pool_details, ["pool_address"]
    )
    return joined.select("line_id", *pool_details.columns)


def filter_listed_pools(pool_contracts: DataFrame, pool_list: DataFrame) -> DataFrame:
    """Keep the contracts whose address appears in the pool list."""
    addresses = parse_requested_addresses(pool_list).select("pool_address").distinct()
    return pool_contracts.join(addresses, "pool_address", "left_semi")


def filter_resolvable_pools(pool_contracts: DataFrame) -> DataFrame:
    """Keep the pools whose contract calls returned both tokens and a fee."""
    required_columns = ["token0", "token1", "fee"]
    return pool_contracts.select("pool_address", *required_columns).dropna(
        subset=required_columns
    )


def with_token_details(
    pools: DataFrame, token_contracts: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the symbol and decimals of `token0` and `token1`, using defaults for missing values.

    A token with a null in any of the `required_columns` gets the defaults for both fields.
    """
    valid_tokens = (
        token_contracts.dropna(subset=required_columns)
        if required_columns
        else token_contracts
    )
    tokens = Dimension.measure(
        valid_tokens.select("token_address", "symbol", "decimals")
    )
    for token_column in ("token0", "token1"):
        details = {
            f"{token_column}_symbol": coalesce("symbol", lit(UNKNOWN_SYMBOL)),
            f"{token_column}_decimals": coalesce("decimals", lit(DEFAULT_DECIMALS)),
        }
        keyed_pools = pools.withColumn("token_address", lower(token_column))
        joined = tokens.join(keyed_pools, "token_address", "left")
        pools = joined.withColumns(details).drop(*tokens.rows.columns)
    return pools


def classify_pools(
    pool_contracts: DataFrame, token_contracts: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return resolvable pools with lowercase token addresses, symbols, fee tier and pool type."""
    pools = with_token_details(
        filter_resolvable_pools(pool_contracts), token_contracts, ["symbol", "decimals"]
    )
    token0 = lower("token0")
    token1 = lower("token1")
    derived_columns = {
        "token0": token0,
        "token1": token1,
        "fee_tier": col("fee"),
        "pool_type": pool_type(token0, token1, config),
    }
    return pools.withColumns(derived_columns).select(*POOL_COLUMNS)


def build_named_pools(
    pool_contracts: DataFrame, token_contracts: DataFrame
) -> DataFrame:
    """Return resolvable pools with their token symbols and a `pool_name` in `A/B` format."""
    pools = with_token_details(filter_resolvable_pools(pool_contracts), token_contracts)
    return pools.withColumn(
        "pool_name", pair_name(col("token0_symbol"), col("token1_symbol"))
    )


def to_stored_pool_rows(pools: DataFrame, run_time: datetime) -> DataFrame:
    """Add audit timestamps to classified pools to match the stored pool table's schema."""
    return pools.withColumns({"created_at": lit(run_time), "updated_at": lit(run_time)})


def merge_pools(
    stored: DataFrame, classified: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert pools, updating only the token symbols and `updated_at` of existing rows."""
    update_columns = ["token0_symbol", "token1_symbol", "updated_at"]
    return merge(
        stored,
        to_stored_pool_rows(classified, run_time),
        ["pool_address"],
        update_columns,
    )


def find_outdated_fields(stored: DataFrame, classified: DataFrame) -> DataFrame:
    """Return one row per pool and field whose stored value differs from the current one."""
    comparisons = [
        struct(
            lit(field).alias("field"),
            stored[field].cast("string").alias("stored_value"),
            classified[field].cast("string").alias("current_value"),
        )
        for field in POOL_COLUMNS[1:]
    ]
    return (
        stored.join(classified, "pool_address")
        .select("pool_address", inline(array(comparisons)))
        .filter(~col("stored_value").eqNullSafe(col("current_value")))
    )


def with_registration(
    df: DataFrame, pools: DataFrame, pool_contracts: DataFrame
) -> DataFrame:
    """Flag whether each row's pool is `registered` in the pool table and `resolvable` on-chain."""
    for flag, lookup in (
        ("registered", pools),
        ("resolvable", filter_resolvable_pools(pool_contracts)),
    ):
        flags = lookup.select("pool_address", lit(True).alias(flag))
        df = df.join(flags, "pool_address", "left").fillna({flag: False})
    return df


def find_unregistered_pools(
    swaps: DataFrame, pools: DataFrame, pool_contracts: DataFrame
) -> DataFrame:
    """Return swap activity and a `resolvable` flag for pools missing from the pool table."""
    activity = swaps.groupBy("pool_address").agg(
        count("*").alias("swap_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    flagged = with_registration(activity, pools, pool_contracts)
    return flagged.filter(~col("registered")).drop("registered")


def watched_pools(spark: SparkSession, config: ChainConfig) -> DataFrame:
    """Return the addresses of the stablecoin pools on the configured watchlist."""
    return create_local_df(spark, zip(config.watched_pools), "pool_address string")


def get_stablecoin_pools_by_type(pools: DataFrame) -> DataFrame:
    """Return the addresses of pools whose stored `pool_type` is 'stablecoin'."""
    return pools.filter(col("pool_type") == "stablecoin").select("pool_address")


def get_stablecoin_pools_by_tokens(
    pool_contracts: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return the addresses of pools in which both tokens are stablecoins."""
    is_stable = is_stable_pair(col("token0"), col("token1"), config)
    return pool_contracts.filter(is_stable).select("pool_address")


def discover_stablecoin_pools(logs: DataFrame, config: ChainConfig) -> DataFrame:
    """Return the stablecoin pools found in the factory's creation logs, plus the watched pools."""
    created_pools = (
        decode_pool_creations(logs, config)
        .filter(is_stable_pair(col("token0"), col("token1"), config))
        .select(
            "pool_address", struct(*CHAIN_ORDER, "token0", "token1").alias("creation")
        )
    )
    return (
        created_pools.unionByName(
            watched_pools(logs.sparkSession, config), allowMissingColumns=True
        )
        .groupBy("pool_address")
        .agg(F.min("creation").alias("creation"))
        .select(
            "pool_address",
            col("pool_address").isin(config.watched_pools).alias("is_watched"),
            "creation.token0",
            "creation.token1",
            col("creation.block_number").alias("created_block"),
        )
    )
