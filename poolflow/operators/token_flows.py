"""Amounts of each token that traders sold to and bought from V3, V2 and Curve pools.

A swap has two legs, each a token and the amount that entered or left the pool. Legs are
pre-aggregated by their index in the pool's token list (`place`), so only a few rows per pool and
day need a token lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    struct,
    when,
)

from poolflow.chain import ChainConfig
from poolflow.functions import words
from poolflow.functions.prices import DEFAULT_DECIMALS, token_units
from poolflow.operators.blocks import with_block_day
from poolflow.operators.joins import Dimension, skew_aware_join
from poolflow.operators.logs import LOG_KEY, is_event, payload_word
from poolflow.operators.routing import build_pool_token_lists, filter_well_formed_logs

# Number of hex digits needed to hold the sum of up to 2^48 words.
SUM_HEX_DIGITS = words.WORD_DIGITS + 12


def _build_leg(
    token_index: Column | int, is_sold: Column | bool, amount: Column, subtrahend=None
) -> Column:
    """Build a leg struct whose size is the absolute `amount` minus an optional hex `subtrahend`."""
    fields = {"place": lit(token_index), "is_sold": lit(is_sold), "amount": amount}
    fields["less"] = lit(subtrahend).cast("string")
    return struct(*(value.alias(name) for name, value in fields.items()))


def _build_v3_leg(token_index: int) -> Column:
    word = payload_word(token_index)
    return when(
        ~words.is_zero(word),
        _build_leg(token_index, ~words.is_negative(word), words.signed(word)),
    )


def _build_v2_leg(token_index: int) -> Column:
    amount_in, amount_out = amounts = lower(payload_word(token_index)), lower(
        payload_word(token_index + 2)
    )
    larger = words.unsigned(greatest(*amounts))
    smaller = words.unsigned(least(*amounts))
    return when(
        amount_in != amount_out,
        _build_leg(token_index, amount_in > amount_out, larger, smaller),
    )


def _build_curve_leg(side: int) -> Column:
    has_indices = words.has_words(col("payload"), 4)
    token_index = when(has_indices, words.to_index(payload_word(2 * side))).otherwise(
        side
    )
    word = when(has_indices, payload_word(2 * side + 1)).otherwise(payload_word(side))
    return when(
        ~words.is_zero(word), _build_leg(token_index, side == 0, words.unsigned(word))
    )


def extract_swap_legs(
    logs: DataFrame, headers: DataFrame, config: ChainConfig
) -> DataFrame:
    """Deduplicate swaps, add their date, and explode them into legs with a non-zero amount."""
    is_curve = is_event(config, "curve_swap")
    legs = {
        f"leg{side}": when(is_event(config, "v3_swap"), _build_v3_leg(side))
        .when(is_curve, _build_curve_leg(side))
        .otherwise(_build_v2_leg(side))
        for side in (0, 1)
    }
    swaps = filter_well_formed_logs(
        logs, config, "v3_swap", "v2_swap", "curve_swap"
    ).select(
        *(*LOG_KEY, "block_number", lower("address").alias("pool_address")),
        is_curve.alias("is_curve"),
        *(leg.alias(name) for name, leg in legs.items()),
    )
    dated_swaps = with_block_day(swaps.distinct(), headers, "flow_date")
    exploded_legs = inline(array(*legs))
    return dated_swaps.select(
        "pool_address", "flow_date", "is_curve", exploded_legs
    ).dropna(subset="place")


def aggregate_daily_token_flows(
    legs: DataFrame, pool_contracts: DataFrame, token_contracts: DataFrame
) -> DataFrame:
    """Aggregate leg and pool counts, exact raw sold/bought amounts and volume per token and day.

    Legs with an unknown token are dropped. Unknown token decimals default to 18.
    """
    totals_by_index = legs.groupBy(
        "pool_address", "flow_date", "is_curve", "place", "is_sold"
    ).agg(
        count("*").alias("legs"),
        words.absolute_sum(col("amount"), col("less")).alias("sum"),
    )
    tokens = when(col("is_curve"), col("coins")).otherwise(col("pair"))
    side_conditions = {"sold_raw": col("is_sold"), "bought_raw": ~col("is_sold")}
    flows = (
        Dimension.measure(build_pool_token_lists(pool_contracts))
        .join(totals_by_index, "pool_address")
        .withColumn("token_address", lower(get(tokens, "place")))
        .dropna(subset="token_address")
        .groupBy("token_address", "flow_date")
        .agg(
            F.sum("legs").alias("leg_count"),
            count_distinct("pool_address").alias("pool_count"),
            *(
                words.absolute_sum(
                    when(condition, col("sum")), digits=SUM_HEX_DIGITS
                ).alias(name)
                for name, condition in side_conditions.items()
            ),
        )
    )
    token_decimals = token_contracts.select("token_address", "decimals")
    raw_volume = sum(words.to_double(col(name)) for name in side_conditions)
    return skew_aware_join(flows, token_decimals, ["token_address"], "left").select(
        *("token_address", "flow_date", "leg_count", "pool_count"),
        *(words.to_decimal_text(col(name)).alias(name) for name in side_conditions),
        token_units(raw_volume, coalesce("decimals", lit(DEFAULT_DECIMALS))).alias(
            "volume"
        ),
    )
