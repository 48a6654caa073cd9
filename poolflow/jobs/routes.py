"""Jobs that write a single route log or token graph. See `rolling_graphs` for hourly maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from poolflow.chain import ALL_BLOCKS, BlockRange
from poolflow.jobs.result import JobResult, finish_job, stopped
from poolflow.operators import route_log, routing, token_graph
from poolflow.operators.route_log import TIME_FRAME_BLOCKS
from poolflow.sources.route_files import (
    ROUTE_LOG_LAYOUT,
    TOKEN_GRAPH_LAYOUT,
    write_route_log,
)
from poolflow.sources.scratch import materialize, materialize_with_metrics
from poolflow.sources.storage import Storage
from poolflow.sources.tables import Tables

LOG_FILE = "route_log.csv"
GRAPH_FILE = "token_graph.csv"
GRAPH_ARCHIVE = "daily_token_graphs"


def extract_routed_swaps(
    tables: Tables, output_dir: str, blocks: BlockRange = ALL_BLOCKS
) -> JobResult:
    """Write the swaps of the routed transactions in a block range as a route log.

    If there are no swaps, no log is created, and any existing log is truncated so that its lines
    are not mistaken for new output.
    """
    logs = tables.raw_logs.filter(blocks.holds())
    swaps, report = materialize_with_metrics(
        routing.routed_swaps(logs, tables.pool_contracts, tables.config),
        swaps=count("*"),
    )
    if not report["swaps"]:
        if Storage(tables.spark).exists(f"{output_dir}/{LOG_FILE}"):
            ROUTE_LOG_LAYOUT.write_without_rows(tables.spark, output_dir, LOG_FILE)
        return stopped(
            "route extraction", "there are no routed swaps in the range", swaps
        )
    missing_columns = {
        c: lit(None).cast("string")
        for c in ROUTE_LOG_LAYOUT.columns
        if c not in swaps.columns
    }
    path = ROUTE_LOG_LAYOUT.write(
        swaps.withColumns(missing_columns), output_dir, LOG_FILE
    )
    return finish_job("route extraction", swaps, path=path, **report)


def build_token_graph(
    lines: DataFrame, output_dir: str, min_txns: int = token_graph.DEFAULT_MIN_TXNS
) -> JobResult:
    """Write the token graph of the contracts that appear on at least `min_txns` log lines."""
    pair_counts = materialize(
        token_graph.count_token_pairs(route_log.parse_lines_lenient(lines))
    )
    graph, report = materialize_with_metrics(
        token_graph.build_edges(pair_counts, min_txns=min_txns).select(
            TOKEN_GRAPH_LAYOUT.columns
        ),
        edges=count("*"),
    )
    path = TOKEN_GRAPH_LAYOUT.write(graph, output_dir, GRAPH_FILE)
    return finish_job("token graph", graph, path=path, **report)


def archive_daily_graphs(lines: DataFrame, output_dir: str) -> JobResult:
    """Rebuild the token graph archive with one snapshot per day, counting back from the latest line."""
    graphs, report = materialize_with_metrics(
        token_graph.build_daily_graphs(lines),
        edges=count("*"),
        new_edges=count_if("is_new"),
    )
    labelled_graphs = graphs.withColumn("label", lit(token_graph.EDGE_LABEL))
    path = TOKEN_GRAPH_LAYOUT.write(
        labelled_graphs.hint("rebalance", "days_back"),
        output_dir,
        GRAPH_ARCHIVE,
        ["days_back"],
    )
    return finish_job("graph archive", graphs, path=path, **report)


def slide_rolling_log(
    lines: DataFrame, output_dir: str, frame: str = "1M"
) -> JobResult:
    """Advance a frame's log by an hour, write the new log and return the action for each line."""
    action = col("action")
    is_retained = action.isin("added", "kept", "stale")
    tagged_lines = route_log.with_slide_action(
        route_log.parse_valid_lines(lines), TIME_FRAME_BLOCKS[frame]
    )
    tagged_lines, report = materialize_with_metrics(
        tagged_lines.select(
            "line_id", "tx_hash", "block_number", "action", "protocol", "line_text"
        ),
        removed=count_if(~is_retained),
        kept=count_if(action.isin("kept", "stale")),
        stale=count_if(action == "stale"),
        new=count_if(action == "added"),
        with_protocol=count_if(is_retained & route_log.has_protocol()),
    )
    path = write_route_log(
        tagged_lines.filter(is_retained),
        output_dir,
        f"route_log_{frame}.csv",
        report["with_protocol"] > 0,
    )
    return finish_job(
        "log slide", tagged_lines.drop("protocol", "line_text"), path=path, **report
    )
