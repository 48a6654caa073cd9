"""The network of all tokens linked by routed swaps, case-insensitive and with no swap threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lower

from poolflow.operators import graph_algorithms as graphs
from poolflow.operators.route_log import parse_valid_lines
from poolflow.sources.scratch import materialize
from poolflow.sources.tables import create_local_df


def build_token_edges(lines: DataFrame) -> DataFrame:
    """Build bidirectional edges between lowercased tokens as input for the graph algorithms.

    `weight` is the pair's line count and `contract` is the lowest address among its pools.
    """
    tokens = lower("input_token"), lower("output_token")
    low = col("low")
    high = col("high")
    contract = col("contract")
    pairs = (
        parse_valid_lines(lines)
        .select(least(*tokens), greatest(*tokens), lower(contract))
        .toDF("low", "high", "contract")
        .filter((contract != "") & (low != "") & (low != high))
        # Reduce the rows with a hash aggregate first; min over strings needs a sort aggregate.
        .groupBy(low, high, contract)
        .count()
        .groupBy(low, high)
        .agg(F.sum("count").alias("weight"), F.min(contract).alias("contract"))
    )
    return materialize(
        pairs.select(
            graphs.explode_bidirectional_edges(low, high), "weight", "contract"
        )
    )


def find_token_components(lines: DataFrame) -> DataFrame:
    """Return each token with the lowest token in its connected component and the component size."""
    return graphs.connected_components(build_token_edges(lines)).withColumnRenamed(
        "node", "token"
    )


def find_shortest_routes(lines: DataFrame, token: str) -> DataFrame:
    """Find each token's `hops` to `token`, with the next token and pool; null if unreachable."""
    edges = build_token_edges(lines)
    next_hop = {"next_token": col("source"), "next_contract": col("contract")}
    schema = "node string, next_token string, next_contract string"
    destination = create_local_df(
        lines.sparkSession, [(token.lower(), None, None)], schema
    )
    routes = graphs.shortest_paths(
        edges, destination, prefer=[col("source")], carry=next_hop
    )
    tokens = edges.select(col("source").alias("node")).distinct()
    return tokens.join(routes, "node", "left").withColumnRenamed("node", "token")


def compute_centrality(lines: DataFrame) -> DataFrame:
    """Compute each token's degree, swap count and PageRank, weighting edges by swap count."""
    scores = graphs.page_rank(build_token_edges(lines))
    return scores.withColumnsRenamed({"node": "token", "strength": "swap_count"})
