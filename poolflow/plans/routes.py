"""Queries on aggregator routes and the token graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from poolflow.chain import BLOCKS_PER_HOUR
from poolflow.jobs import routes
from poolflow.jobs.rolling_graphs import (
    RouteState,
    published_log,
    refresh_token_graphs,
    update_routes,
)
from poolflow.operators import route_log, routing, sketches, token_network
from poolflow.operators.blocks import get_chain_head
from poolflow.sources.scratch import new_run_folder
from poolflow.sources.tables import Tables

NUM_HOURLY_UPDATES = 6


def _prepare_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return Tables(spark, data_dir).route_lines, new_run_folder(spark, "routes")


def routed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs of transactions that involve an aggregator, with their swap protocol."""
    tables = Tables(spark, data_dir)
    return routing.get_routed_logs(tables.raw_logs, tables.config)


def routed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of swaps routed through an aggregator, per day and protocol."""
    tables = Tables(spark, data_dir)
    return routing.compute_routed_share(
        tables.raw_logs, tables.block_headers, tables.config
    )


def routed_swap_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the swaps of routed transactions with their input and output tokens."""
    output_dir = new_run_folder(spark, "routes")
    return routes.extract_routed_swaps(Tables(spark, data_dir), output_dir).rows


def routed_trade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aggregator transaction's pool path, path shape, and tokens sold and bought."""
    tables = Tables(spark, data_dir)
    return routing.build_trade_paths(
        tables.raw_logs, tables.pool_contracts, tables.config
    )


def parse_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid route log lines, in both short and long format, into one typed DataFrame."""
    return route_log.parse_valid_lines(Tables(spark, data_dir).route_lines).drop(
        "line_text"
    )


def rolling_log_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the longest rolling log by one hour and return the outcome for each line."""
    return routes.slide_rolling_log(*_prepare_run(spark, data_dir)).rows


def approx_heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pools with an estimated 2% or more of a time frame's routed swaps."""
    return sketches.find_heavy_hitter_contracts(
        route_log.parse_valid_lines(Tables(spark, data_dir).route_lines)
    )


def token_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of token pairs traded in pools with at least ten route log lines."""
    return routes.build_token_graph(*_prepare_run(spark, data_dir)).rows


def token_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the latest hour and return the token graphs of all five time frames."""
    lines, run_dir = _prepare_run(spark, data_dir)
    state = RouteState(spark, f"{run_dir}/state")
    return refresh_token_graphs(lines, state, f"{run_dir}/published").rows


def segmented_route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the log segments with the latest hour, then count lines per frame and contract."""
    lines, run_dir = _prepare_run(spark, data_dir)
    for batch in (lines.filter(~route_log.is_fresh()), lines):
        state = RouteState(spark, f"{run_dir}/state")
        refresh_token_graphs(batch, state, f"{run_dir}/published", in_segments=True)
    frame_logs = (
        published_log(spark, f"{run_dir}/published", frame).withColumn(
            "frame", lit(frame)
        )
        for frame in route_log.TIME_FRAME_BLOCKS
    )
    by_contract = reduce(DataFrame.union, frame_logs).groupBy("frame", "contract")
    return by_contract.agg(
        count("*").alias("line_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def hourly_route_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six hourly updates up to the chain head and return all five token graphs after each."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_folder(spark, "routes")
    state = RouteState(spark, f"{run_dir}/state")
    head = get_chain_head(tables.block_headers)
    hour_offsets = range(1 - NUM_HOURLY_UPDATES, 1)
    end_blocks = (
        [head.block + offset * BLOCKS_PER_HOUR for offset in hour_offsets]
        if head
        else [-1]
    )
    results = [
        update_routes(tables, state, block, f"{run_dir}/published").rows
        for block in end_blocks
    ]
    return reduce(DataFrame.union, results)


def daily_token_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one token graph per day, flagging edges that were absent on the previous day."""
    return routes.archive_daily_graphs(*_prepare_run(spark, data_dir)).rows


def token_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the token graph."""
    return token_network.find_token_components(Tables(spark, data_dir).route_lines)


def token_hops_to_weth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count and first hop of each token's shortest path to WETH."""
    tables = Tables(spark, data_dir)
    return token_network.find_shortest_routes(tables.route_lines, tables.config.weth)


def token_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's centrality in routed trading using weighted PageRank."""
    return token_network.compute_centrality(Tables(spark, data_dir).route_lines)
