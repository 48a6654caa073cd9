"""Transactions routed through an aggregator and the swaps they contain."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from poolflow.chain import ChainConfig
from poolflow.functions import words
from poolflow.operators.blocks import with_block_day
from poolflow.operators.joins import Dimension, skew_aware_join
from poolflow.operators.logs import (
    LOG_KEY,
    matches_event_shape,
    is_event,
    has_valid_hex_words,
    payload_word,
)

PROTOCOLS = {
    "v3_swap": "Uniswap V3",
    "v2_swap": "Uniswap V2",
    "curve_swap": "Curve",
    "v4_swap": "Uniswap V4",
}
ZERO_ADDRESS = "0x" + "0" * words.ADDRESS_DIGITS


def detect_protocol(config: ChainConfig) -> Column:
    """Detect the protocol from a log's first topic. V4 swaps must come from the V4 manager."""
    is_v4 = is_event(config, "v4_swap") & (lower("address") == config.v4_manager)
    return (
        when(is_event(config, "v3_swap"), PROTOCOLS["v3_swap"])
        .when(is_event(config, "v2_swap"), PROTOCOLS["v2_swap"])
        .when(is_event(config, "curve_swap"), PROTOCOLS["curve_swap"])
        .when(is_v4, PROTOCOLS["v4_swap"])
    )


def filter_well_formed_logs(
    logs: DataFrame, config: ChainConfig, *events: str
) -> DataFrame:
    """Keep logs of the given events that have valid hex words and all required fields."""
    has_fields = reduce(or_, (matches_event_shape(config, event) for event in events))
    return logs.filter(has_fields & has_valid_hex_words())


def _join_routed_transactions(
    df: DataFrame,
    logs: DataFrame,
    config: ChainConfig,
    how: str,
    within_block: bool = False,
) -> DataFrame:
    """Join `df` to the transactions that have an aggregator log, flagged as `routed`."""
    join_keys = ["tx_hash", "block_number"] if within_block else ["tx_hash"]
    routed_txs = (
        logs.filter(lower("address").isin(config.aggregators))
        .select(join_keys)
        .distinct()
    )
    return skew_aware_join(
        df, routed_txs.withColumn("routed", lit(True)), join_keys, how
    )


def get_routed_logs(logs: DataFrame, config: ChainConfig) -> DataFrame:
    """Return the deduplicated logs of routed transactions, with their swap protocol if any."""
    labelled_logs = logs.select(
        *LOG_KEY,
        "block_number",
        lower("address").alias("address"),
        detect_protocol(config).alias("protocol"),
    )
    return _join_routed_transactions(
        labelled_logs, logs, config, "left_semi"
    ).distinct()


def _token_indices(config: ChainConfig) -> tuple[Column, Column]:
    """Return the indices of a swap's input and output tokens in its pool's token list.

    Both are null if the swap has no direction. For V3 and V2, the input is the token that left the
    pool, following the existing route log convention.
    """
    first_word = payload_word(0)
    third_word = payload_word(2)
    amount0_in = lower(first_word)
    amount0_out = lower(third_word)
    is_token0_outflow = when(
        is_event(config, "v3_swap"),
        when(~words.is_zero(first_word), words.is_negative(first_word)),
    ).when(amount0_in != amount0_out, amount0_in < amount0_out)

    is_curve = is_event(config, "curve_swap")
    has_indices = is_curve & words.has_words(col("payload"), 4)
    sold_index = when(has_indices, words.to_index(first_word)).when(is_curve, 0)
    bought_index = when(has_indices, words.to_index(third_word)).when(is_curve, 1)
    return sold_index.otherwise(
        (~is_token0_outflow).cast("int")
    ), bought_index.otherwise(is_token0_outflow.cast("int"))


def build_pool_token_lists(pool_contracts: DataFrame) -> DataFrame:
    """Return each pool's token `pair` and its `coins`, cut at the first null or zero address."""
    terminator_flags = transform(
        "coins", lambda coin: coin.isNull() | (lower(coin) == ZERO_ADDRESS)
    )
    coin_count = (
        array_position(array_append(terminator_flags, True), True).cast("int") - 1
    )
    return pool_contracts.select(
        "pool_address",
        array("token0", "token1").alias("pair"),
        F.slice("coins", 1, coin_count).alias("coins"),
    )


def _is_curve() -> Column:
    return col("protocol") == PROTOCOLS["curve_swap"]


def _extract_hops(
    logs: DataFrame,
    pool_contracts: DataFrame,
    config: ChainConfig,
    within_block: bool = False,
) -> DataFrame:
    """Extract deduplicated V3, V2 and Curve swaps of routed transactions, with tokens if known."""
    input_index, output_index = _token_indices(config)
    swaps = filter_well_formed_logs(
        logs, config, "v3_swap", "v2_swap", "curve_swap"
    ).select(
        *LOG_KEY,
        "block_number",
        col("address").alias("contract"),
        detect_protocol(config).alias("protocol"),
        input_index.alias("input_place"),
        output_index.alias("output_place"),
    )
    routed = _join_routed_transactions(
        swaps, logs, config, "left_semi", within_block
    ).distinct()
    tokens = when(_is_curve(), col("coins")).otherwise(col("pair"))
    return (
        Dimension.measure(build_pool_token_lists(pool_contracts))
        .join(
            routed.withColumn("pool_address", lower("contract")), "pool_address", "left"
        )
        .select(
            *LOG_KEY,
            "contract",
            get(tokens, "input_place").alias("input_token"),
            get(tokens, "output_place").alias("output_token"),
            "block_number",
            "protocol",
        )
    )


def routed_swaps(
    logs: DataFrame,
    pool_contracts: DataFrame,
    config: ChainConfig,
    within_block: bool = False,
) -> DataFrame:
    """Return the V3, V2 and Curve swaps of routed transactions with known input and output tokens.

    `within_block` requires the aggregator log to be in the same block as the swap, so the result
    doesn't depend on how the logs are split into block ranges.
    """
    hops = _extract_hops(logs, pool_contracts, config, within_block)
    return hops.dropna(subset=["input_token", "output_token"])


def build_trade_paths(
    logs: DataFrame, pool_contracts: DataFrame, config: ChainConfig
) -> DataFrame:
    """Return each routed transaction's `hops`, `pool_path`, `shape`, and sold and bought tokens.

    The shape is 'unresolved' if any hop has an unknown token, 'split' if a hop doesn't sell what
    the previous hop bought, 'cycle' if the trade starts and ends with the same token, and 'chain'
    otherwise. Only cycles and chains have sold and bought tokens. A transaction's hops are
    collected into a single row, which building the path requires anyway.
    """
    input_token = lower("input_token")
    output_token = lower("output_token")
    hop = struct(
        "log_index",
        lower("contract").alias("pool"),
        when(_is_curve(), input_token).otherwise(output_token).alias("sold"),
        when(_is_curve(), output_token).otherwise(input_token).alias("bought"),
    )
    by_transaction = _extract_hops(logs, pool_contracts, config).groupBy("tx_hash")
    trades = by_transaction.agg(
        sort_array(collect_list(hop)).alias("path"),
        bool_or(input_token.isNull() | output_token.isNull()).alias("is_unresolved"),
    )

    sold_tokens = col("path.sold")
    bought_tokens = col("path.bought")
    hop_count = size("path")
    first_sold = get(sold_tokens, 0)
    last_bought = get(bought_tokens, hop_count - 1)
    shape = (
        when(col("is_unresolved"), "unresolved")
        .when(
            F.slice(sold_tokens, 2, hop_count - 1)
            != F.slice(bought_tokens, 1, hop_count - 1),
            "split",
        )
        .when(first_sold == last_bought, "cycle")
        .otherwise("chain")
    )
    is_connected = shape.isin("cycle", "chain")
    return trades.select(
        "tx_hash",
        hop_count.alias("hops"),
        array_join("path.pool", ">").alias("pool_path"),
        shape.alias("shape"),
        when(is_connected, first_sold).alias("sold_token"),
        when(is_connected, last_bought).alias("bought_token"),
    )


def compute_routed_share(
    logs: DataFrame, headers: DataFrame, config: ChainConfig
) -> DataFrame:
    """Compute total swaps, routed swaps and transactions, and routed share per day and protocol."""
    swaps = (
        filter_well_formed_logs(logs, config, *PROTOCOLS)
        .select(*LOG_KEY, "block_number", detect_protocol(config).alias("protocol"))
        .filter(col("protocol").isNotNull())
        .distinct()
    )
    routed_tx_hash = when(col("routed"), col("tx_hash"))
    return (
        _join_routed_transactions(
            with_block_day(swaps, headers, "swap_date"), logs, config, "left"
        )
        .groupBy("swap_date", "protocol")
        .agg(
            count("*").alias("swap_count"),
            count("routed").alias("routed_swaps"),
            count_distinct(routed_tx_hash).alias("routed_transactions"),
        )
        .withColumn("routed_share", col("routed_swaps") / col("swap_count"))
    )
