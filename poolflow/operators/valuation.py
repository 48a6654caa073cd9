"""Valuation of pool reserves and trading volume in token units, ETH and USD."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    lower,
    stack,
    struct,
    try_divide,
    when,
)

from poolflow.chain import ChainConfig
from poolflow.functions import prices, words
from poolflow.functions.numbers import zero_if_null, integer_divide
from poolflow.operators.blocks import with_block_day
from poolflow.operators.features import pool_history_window
from poolflow.operators.graph_algorithms import shortest_paths
from poolflow.operators.joins import Dimension
from poolflow.operators.logs import CHAIN_ORDER, decode_v3
from poolflow.operators.metrics import METRIC_KEY
from poolflow.operators.ordering import forward_fill
from poolflow.operators.pools import with_token_details
from poolflow.operators.routing import PROTOCOLS
from poolflow.sources.scratch import materialize
from poolflow.sources.tables import create_local_df

FALLBACK_ETH_PRICE = 2500.0
V2_FEE = 3000
DAYS_PER_YEAR = 365
TOKEN_METADATA_COLUMNS = ("symbol", "token_name", "decimals")

# A chunk (`stretch`) is one block, or LOGS_PER_STRETCH consecutive logs of a larger block.
LOG_CHUNK_KEY = ["block_number", "stretch"]
LOGS_PER_STRETCH = 10_000


def _with_eth_side(pool_contracts: DataFrame, config: ChainConfig) -> DataFrame:
    """Add `eth_side`: the index (0 or 1) of the WETH token, or null if neither token is WETH."""
    side = when(lower("token0") == config.weth, 0).when(
        lower("token1") == config.weth, 1
    )
    return pool_contracts.withColumn("eth_side", side)


def _select_by_eth_side(if_token0: Column | str, if_token1: Column | str) -> Column:
    return get(array(if_token0, if_token1), "eth_side")


def _decode_token_price(sqrt_price_x96: Column) -> Column:
    return prices.token_price(
        sqrt_price_x96, col("token0_decimals"), col("token1_decimals")
    )


def _decode_eth_price(sqrt_price_x96: Column) -> Column:
    price = _decode_token_price(sqrt_price_x96)
    return when(col("eth_side") == 0, price).otherwise(1 / price)


def get_eth_pools(pool_contracts: DataFrame, config: ChainConfig) -> DataFrame:
    """Return V3 and V2 pools with a known `eth_reserve`. `tvl_eth` assumes equal-value sides."""
    eth_reserve = (
        _select_by_eth_side("reserve0", "reserve1").cast("double") / prices.WEI_PER_ETH
    )
    return (
        _with_eth_side(pool_contracts.filter(col("protocol").isin("v3", "v2")), config)
        .withColumns({"eth_reserve": eth_reserve, "tvl_eth": 2 * eth_reserve})
        .dropna(subset="eth_reserve")
    )


def pool_states(
    pool_contracts: DataFrame,
    token_contracts: DataFrame,
    config: ChainConfig,
    run_time: datetime,
) -> DataFrame:
    """Return a state snapshot of each ETH pool, dropping pools with any missing call result."""
    is_v3 = col("protocol") == "v3"
    sqrt_price = col("slot0.sqrt_price_x96")
    complete_pools = (
        get_eth_pools(pool_contracts, config)
        .dropna(subset=["token0", "token1", "reserve0", "reserve1"])
        .filter(
            ~is_v3
            | (isnotnull("fee") & isnotnull("liquidity") & sqrt_price.isNotNull())
        )
    )
    paired_reserve = prices.token_units(
        _select_by_eth_side("reserve1", "reserve0"),
        _select_by_eth_side("token1_decimals", "token0_decimals"),
    )
    # Match existing snapshots, which report V3 fees in percent and the fixed V2 fee as a fraction.
    fee = when(is_v3, col("fee")).otherwise(V2_FEE)
    display_fee = when(is_v3, prices.fee_percent(fee)).otherwise(
        prices.fee_fraction(fee)
    )
    return with_token_details(
        complete_pools, token_contracts, TOKEN_METADATA_COLUMNS
    ).select(
        "pool_address",
        when(is_v3, PROTOCOLS["v3_swap"])
        .otherwise(PROTOCOLS["v2_swap"])
        .alias("protocol"),
        "token0_symbol",
        "token1_symbol",
        _select_by_eth_side("token1_symbol", "token0_symbol").alias("paired_symbol"),
        "eth_reserve",
        paired_reserve.alias("paired_reserve"),
        fee.alias("fee_tier"),
        display_fee.alias("fee_percentage"),
        when(is_v3, _decode_token_price(sqrt_price)).alias("current_price"),
        "tvl_eth",
        lit(run_time).alias("snapshot_time"),
    )


def get_eth_price(
    pool_contracts: DataFrame, token_contracts: DataFrame, config: ChainConfig
) -> float:
    """Return the USD price of ETH from the price pool, or a fallback if it is unavailable."""
    price_pool = pool_contracts.filter(col("pool_address") == config.price_pool)
    valid_pool = _with_eth_side(price_pool, config).dropna(
        subset=["token0", "token1", "eth_side"]
    )
    price = F.max(_decode_eth_price(col("slot0.sqrt_price_x96")))
    price_df = with_token_details(
        valid_pool, token_contracts, TOKEN_METADATA_COLUMNS
    ).select(price)
    return price_df.collect()[0][0] or FALLBACK_ETH_PRICE


def compute_tvl_usd(
    pool_contracts: DataFrame, config: ChainConfig, price: float
) -> DataFrame:
    """Compute each ETH pool's total value locked (TVL) in USD at the given ETH price."""
    return get_eth_pools(pool_contracts, config).select(
        "pool_address",
        "eth_reserve",
        lit(price).alias("eth_price_usd"),
        (col("tvl_eth") * price).alias("tvl_usd"),
    )


def _to_abs_eth(amount: Column) -> Column:
    return F.abs(words.to_double(amount)) / prices.WEI_PER_ETH


def _with_log_chunk(logs: DataFrame) -> DataFrame:
    return logs.withColumn(
        "stretch", integer_divide(col("log_index"), LOGS_PER_STRETCH)
    )


def _aggregate_by_chunk(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them per chunk and pool, with the chunk's closing price.

    `dollars` is the USD volume from the chunk's first price quote onward. `early_eth` is the ETH
    volume before that quote.
    """
    running_window = Window.partitionBy(LOG_CHUNK_KEY).orderBy(*CHAIN_ORDER)
    chunk_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_price = last("price", ignorenulls=True)
    return (
        events.repartition(*LOG_CHUNK_KEY)
        .distinct()
        .withColumns(
            {
                "latest": last_price.over(running_window),
                "closing_price": last_price.over(chunk_window),
            }
        )
        .groupBy(*LOG_CHUNK_KEY, "pool_address")
        .agg(
            count("eth").alias("swap_count"),
            F.sum("eth").alias("eth"),
            F.sum(col("eth") * col("latest")).alias("dollars"),
            F.sum(when(isnull("latest"), col("eth"))).alias("early_eth"),
            F.max("closing_price").alias("closing_price"),
        )
    )


def _get_opening_prices(chunk_totals: DataFrame) -> DataFrame:
    """Return each chunk's `opening_price`: the last price quoted before it, or the fallback."""
    is_end, price = col("is_end"), col("price")
    boundaries = (
        chunk_totals.groupBy(LOG_CHUNK_KEY)
        .agg(F.max("closing_price").alias("price"))
        .withColumn("is_end", explode(array(lit(False), lit(True))))
        .filter(~is_end | price.isNotNull())
        .withColumn("price", when(is_end, price))
    )
    opening_price = coalesce(price, lit(FALLBACK_ETH_PRICE)).alias("opening_price")
    filled = forward_fill(boundaries, "price", [*LOG_CHUNK_KEY, "is_end"])
    return filled.filter(~is_end).select(*LOG_CHUNK_KEY, opening_price)


def compute_daily_volume_usd(
    logs: DataFrame,
    headers: DataFrame,
    pool_contracts: DataFrame,
    token_contracts: DataFrame,
    config: ChainConfig,
) -> DataFrame:
    """Compute each ETH pool's daily volume, valuing each swap at the price pool's as-of price.

    The logs are scanned once. A single shuffle of the ETH swaps by chunk covers deduplication,
    forward-filling the price and aggregation. Only the chunk totals, which carry no transaction
    hashes, are then materialized and joined to each chunk's opening price.
    """
    is_price_pool = col("pool_address") == config.price_pool
    relevant_pools = (
        _with_eth_side(pool_contracts, config)
        .withColumn("quotes", is_price_pool & isnotnull("token0") & isnotnull("token1"))
        .filter(isnotnull("eth_side") | col("quotes"))
    )
    pool_metadata = with_token_details(relevant_pools, token_contracts).select(
        "pool_address", "eth_side", "quotes", "token0_decimals", "token1_decimals"
    )
    swaps = decode_v3(logs, config, "amount0", "amount1", "sqrt_price_x96")
    quoted_price = when(
        col("quotes"), _decode_eth_price(words.to_double(col("sqrt_price_x96")))
    )
    eth_amount = _to_abs_eth(_select_by_eth_side("amount0", "amount1"))
    events = _with_log_chunk(
        Dimension.measure(pool_metadata).join(swaps, "pool_address")
    ).select(
        *CHAIN_ORDER,
        "stretch",
        "pool_address",
        eth_amount.alias("eth"),
        quoted_price.alias("price"),
    )

    chunk_totals = materialize(_aggregate_by_chunk(events))
    opening_prices = with_block_day(_get_opening_prices(chunk_totals), headers)
    volume_usd = zero_if_null("dollars") + zero_if_null(
        col("early_eth") * col("opening_price")
    )
    return (
        chunk_totals.filter(col("swap_count") > 0)
        .join(opening_prices, LOG_CHUNK_KEY)
        .groupBy(*METRIC_KEY)
        .agg(
            F.sum("swap_count").alias("swap_count"),
            F.sum("eth").alias("volume_eth"),
            F.sum(volume_usd).alias("volume_usd"),
        )
    )


def compute_daily_prices(
    swaps: DataFrame, pool_contracts: DataFrame, token_contracts: DataFrame
) -> DataFrame:
    """Compute each pool's daily OHLC and volume-weighted average price, in token1 per token0.

    All aggregates combine map-side, so a hot pool's swaps are never shuffled to a single task.
    """
    valid_pools = pool_contracts.dropna(subset=["token0", "token1"])
    pool_metadata = with_token_details(valid_pools, token_contracts)
    pool_decimals = Dimension.measure(
        pool_metadata.select("pool_address", "token0_decimals", "token1_decimals")
    )
    amount = prices.token_units(
        F.abs(words.to_double(col("amount0"))), col("token0_decimals")
    )
    priced_swaps = pool_decimals.join(swaps, "pool_address").withColumns(
        {
            "price": _decode_token_price(words.to_double(col("sqrt_price_x96"))),
            "amount": amount,
        }
    )

    ordered_price = struct(*CHAIN_ORDER, "price")
    volume = F.sum("amount")
    by_day = priced_swaps.dropna(subset="price").groupBy(*METRIC_KEY)
    daily_prices = by_day.agg(
        count("*").alias("swap_count"),
        F.min(ordered_price)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(ordered_price)["price"].alias("close_price"),
        volume.alias("token0_volume"),
        try_divide(F.sum(col("price") * col("amount")), volume).alias("weighted_price"),
    )
    return daily_prices.withColumn(
        "previous_close", lag("close_price").over(pool_history_window())
    )


def compute_fee_yield(
    swaps: DataFrame, pool_contracts: DataFrame, config: ChainConfig, days: int
) -> DataFrame:
    """Compute each V3 ETH pool's fees from `days` days of swaps and its annualized yield on TVL."""
    volumes = swaps.groupBy("pool_address").agg(
        count("*").alias("swaps"),
        F.sum(_to_abs_eth(col("amount0"))).alias("volume0"),
        F.sum(_to_abs_eth(col("amount1"))).alias("volume1"),
    )
    volume = zero_if_null(_select_by_eth_side("volume0", "volume1"))
    fees = volume * prices.fee_fraction(col("fee"))
    return (
        get_eth_pools(pool_contracts, config)
        .filter((col("protocol") == "v3") & isnotnull("fee"))
        .join(volumes, "pool_address", "left")
        .select(
            "pool_address",
            zero_if_null("swaps").alias("swap_count"),
            volume.alias("volume_eth"),
            fees.alias("fees_eth"),
            "tvl_eth",
            (try_divide(fees, "tvl_eth") * DAYS_PER_YEAR / days).alias("annual_yield"),
        )
    )


def compute_token_prices(
    pool_contracts: DataFrame, token_contracts: DataFrame, config: ChainConfig
) -> DataFrame:
    """Price each token in ETH via its shortest path of active V3 pools, most liquid pool first."""
    token0 = lower("token0")
    token1 = lower("token1")
    price = prices.raw_price(col("slot0.sqrt_price_x96"))
    is_active = (col("liquidity").cast("double") > 0) & (price > 0)
    # `rate` is the price of one raw unit of the target token in raw units of the source token.
    bidirectional_edges = stack(
        lit(2), token0, token1, 1 / price, token1, token0, price
    )
    edges = pool_contracts.filter(
        (col("protocol") == "v3") & (token0 != token1) & is_active
    ).select(
        bidirectional_edges.alias("source", "target", "rate"),
        "pool_address",
        "liquidity",
    )
    weth_node = create_local_df(
        pool_contracts.sparkSession,
        [(config.weth, None, 1 / prices.WEI_PER_ETH)],
        "node string, via_pool string, raw_worth double",
    )
    reachable_tokens = shortest_paths(
        materialize(edges),
        weth_node,
        prefer=[words.descending_sort_key(col("liquidity")), col("pool_address")],
        carry={
            "via_pool": col("pool_address"),
            "raw_worth": col("raw_worth") * col("rate"),
        },
    )
    raw_units_per_token = F.pow(
        lit(10.0), coalesce("decimals", lit(prices.DEFAULT_DECIMALS))
    )
    return reachable_tokens.join(
        token_contracts, col("node") == col("token_address"), "left"
    ).select(
        col("node").alias("token"),
        "hops",
        "via_pool",
        (col("raw_worth") * raw_units_per_token).alias("price_eth"),
    )
