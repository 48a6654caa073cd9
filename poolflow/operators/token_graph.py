"""Token graphs whose edges are token pairs traded through high-activity pools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
)

from poolflow.chain import BLOCKS_PER_DAY
from poolflow.functions.numbers import integer_divide
from poolflow.operators.joins import skew_aware_join
from poolflow.operators.route_log import (
    parse_distinct_swaps,
    has_protocol,
    max_block_subquery,
    parse_valid_lines,
)
from poolflow.sources.scratch import materialize

EDGE_KEY = ("node1", "node2", "contract")
EDGE_LABEL = "UNKNOWN"
DEFAULT_MIN_TXNS = 10
THRESHOLD_PERCENT = 2


def _has_contract_and_tokens() -> Column:
    # The empty string sorts first, so checking `node1` covers both tokens.
    return (col("contract") != "") & (col("node1") != "")


def count_token_pairs(swaps: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count swaps per contract and unordered token pair within each `group_by` group."""
    token_columns = ("input_token", "output_token")
    aggregations = [count("*").alias("swap_count")]
    if "block_number" in swaps.columns:
        aggregations.append(F.max("block_number").alias("last_block"))
    return swaps.groupBy(
        *group_by,
        least(*token_columns).alias("node1"),
        greatest(*token_columns).alias("node2"),
        "contract"
    ).agg(*aggregations)


def count_pairs_by_protocol_flag(lines: DataFrame, group_column: str) -> DataFrame:
    """Count token pairs by `group_column` and by whether the line has a protocol."""
    flagged_lines = lines.withColumn("names_protocol", has_protocol()).drop(
        "block_number"
    )
    return count_token_pairs(flagged_lines, [group_column, "names_protocol"])


def sum_pair_counts_by_frame(pair_counts: DataFrame) -> DataFrame:
    """Explode `frames` in the output of `count_pairs_by_protocol_flag` and sum counts per frame."""
    return (
        pair_counts.withColumn("frame", explode("frames"))
        .groupBy("frame", *EDGE_KEY)
        .agg(F.sum("swap_count"), bool_or("names_protocol"))
        .toDF("frame", *EDGE_KEY, "swap_count", "names_protocol")
    )


def build_edges(
    pair_counts: DataFrame, group_by: Sequence[str] = (), min_txns: int | None = None
) -> DataFrame:
    """Build edges from pairs of distinct tokens whose contract has at least `min_txns` swaps.

    The threshold defaults to 2% of the group's swaps. Self-swaps count toward their contract's
    total; swaps missing a contract or token count only toward the group total. `pair_counts` is
    scanned up to three times, so it should be materialized.
    """
    valid_pairs = pair_counts.filter(_has_contract_and_tokens())
    total_swaps = F.sum("swap_count")
    contract_totals = valid_pairs.groupBy(*group_by, "contract").agg(
        total_swaps.alias("_own")
    )
    default_threshold = greatest(
        integer_divide(total_swaps * THRESHOLD_PERCENT, 100), lit(1)
    )
    if min_txns is not None:
        contract_totals = contract_totals.withColumn(
            "min_txns", lit(min_txns).cast("bigint")
        )
    elif group_by:
        contract_totals = skew_aware_join(
            contract_totals,
            pair_counts.groupBy(*group_by).agg(default_threshold.alias("min_txns")),
            group_by,
        )
    else:
        contract_totals = contract_totals.withColumn(
            "min_txns", pair_counts.select(default_threshold).scalar()
        )

    qualified_contracts = contract_totals.filter(col("_own") >= col("min_txns")).drop(
        "_own"
    )
    edges = valid_pairs.filter(col("node1") != col("node2")).withColumn(
        "label", lit(EDGE_LABEL)
    )
    return skew_aware_join(edges, qualified_contracts, [*group_by, "contract"])


def build_daily_graphs(lines: DataFrame) -> DataFrame:
    """Build one graph per day back from the latest line, flagging edges absent the day before."""
    age_in_blocks = max_block_subquery(parse_valid_lines(lines)) - col("block_number")
    swaps = parse_distinct_swaps(lines).withColumn(
        "days_back", integer_divide(age_in_blocks, BLOCKS_PER_DAY)
    )
    daily_edges = build_edges(
        materialize(count_token_pairs(swaps, ["days_back"])), ["days_back"]
    )
    previous_days_back = lead("days_back").over(
        Window.partitionBy(*EDGE_KEY).orderBy("days_back")
    )
    is_new = ~previous_days_back.eqNullSafe(col("days_back") + 1)
    return daily_edges.select("days_back", *EDGE_KEY, is_new.alias("is_new"))
