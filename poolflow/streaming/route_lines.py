"""Streaming jobs over route lines: sliding-window activity and a trailing-window token graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, lit, when

from poolflow.chain import BLOCKS_PER_DAY, BLOCKS_PER_HOUR
from poolflow.operators import route_log, token_graph
from poolflow.sources.route_files import SHORT_ROUTE_LOG_LAYOUT
from poolflow.sources.scratch import observe_metrics, staged
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables
from poolflow.streaming import watermarks
from poolflow.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, start
from poolflow.streaming.watermarks import (
    EVENT_TIME_COLUMN,
    Watermark,
    event_time_to_block,
    blocks_to_interval,
)

WINDOWS_SCHEMA = (
    "window_start bigint, window_end bigint, contract string, swap_count bigint"
)
GRAPH_SCHEMA = (
    "node1 string, node2 string, contract string, swap_count bigint, last_block bigint"
)

LINE_KEY = ("block_number", "tx_hash", "contract", "input_token", "output_token")
WINDOW_KEY = ["window_start", "contract"]


def _block_partition_expr(block_column: str, days: int) -> str:
    return f"{block_column} div {days * BLOCKS_PER_DAY}"


def _count_open_windows(swaps: DataFrame, watermark: Watermark) -> DataFrame:
    """Count deduplicated on-time lines per contract and window until the watermark closes it."""
    window = F.window(
        EVENT_TIME_COLUMN,
        blocks_to_interval(BLOCKS_PER_DAY),
        blocks_to_interval(BLOCKS_PER_HOUR),
    )
    counts_df = (
        watermark.first_arrivals(swaps, LINE_KEY).groupBy(window, "contract").count()
    )
    bounds = (
        event_time_to_block(col(f"window.{bound}")).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return counts_df.select(*bounds, "contract", col("count").alias("swap_count"))


def _recounted_windows(
    lines_table: StoredTable, incoming_df: DataFrame, max_window_start: int
) -> DataFrame:
    """Recompute from stored lines the windows `incoming_df` affects, up to `max_window_start`."""
    hours_df = incoming_df.select(
        route_log.hour_start_block().alias("hour_start")
    ).distinct()
    window_start = col("window_start")
    affected_df = (
        route_log.explode_day_windows(hours_df)
        .filter(window_start <= max_window_start)
        .select(window_start)
    )
    boundary_blocks = explode(
        array(window_start, window_start + BLOCKS_PER_DAY - 1)
    ).alias("block_number")
    lines_df = lines_table.read(
        lines_table.partitions_of(affected_df.select(boundary_blocks))
    )
    windows_df = route_log.count_sliding_window_swaps(
        route_log.count_hourly_swaps(lines_df)
    )
    return windows_df.join(affected_df, "window_start", "left_semi")


def keep_sliding_activity(
    tables: Tables,
    folder: str,
    pace: Pace = CATCH_UP_TRIGGER,
    watermark: Watermark = Watermark(),
) -> TableStream:
    """Maintain swap counts per contract over one-day windows that slide by one hour.

    Open windows are aggregated in the state store and evicted once they close. Those counts are
    exact for windows that start after the latest late line. Earlier windows affected by a batch are
    recomputed from the stored lines of their days.
    """
    spark = tables.spark
    lines_df = tables.stream("route_lines", pace.files_per_batch)
    day_expr = _block_partition_expr("block_number", 1)
    lines_table = StoredTable(
        spark,
        f"{folder}/lines",
        SHORT_ROUTE_LOG_LAYOUT.schema,
        day_expr,
        "block_number",
    )
    windows_table = StoredTable(
        spark,
        f"{folder}/windows",
        WINDOWS_SCHEMA,
        _block_partition_expr("window_start", 7),
    )
    swaps = (
        route_log.parse_valid_lines(lines_df)
        .select(*LINE_KEY)
        .filter(col("contract") != "")
    )
    windows_df = _count_open_windows(swaps, watermark)
    block_col = col("block_number")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        progress = {
            "horizon": 0,
            "last_late_block": -BLOCKS_PER_DAY,
        } | windows_table.notes
        max_late_block = F.max(
            when(~watermarks.is_on_time(progress["horizon"]), block_col)
        )
        batch_df, observation = observe_metrics(
            batch_df,
            first_block=F.min(block_col),
            horizon=watermark.horizon(progress["horizon"]),
            last_late_block=greatest(max_late_block, lit(progress["last_late_block"])),
        )
        with staged(batch_df) as staged_df:
            first_block = observation.get["first_block"]
            last_late_block = observation.get["last_late_block"]
            if first_block is None:
                return
            incoming_df = staged_df.filter("NOT from_state").select(*LINE_KEY)
            lines_table.insert_missing(incoming_df.distinct(), LINE_KEY)
            counts_df = staged_df.filter(col("window_start") > last_late_block).select(
                windows_df.columns
            )
            if first_block - BLOCKS_PER_DAY < last_late_block:
                counts_df = counts_df.unionByName(
                    _recounted_windows(lines_table, incoming_df, last_late_block)
                )
            windows_table.upsert(
                counts_df,
                WINDOW_KEY,
                **{name: observation.get[name] for name in progress},
            )

    return start(
        watermarks.union_stateful_and_passthrough(windows_df, swaps),
        folder,
        upsert_batch,
        pace,
        lines_table,
        windows_table,
    )


def keep_token_graph(
    tables: Tables, folder: str, pace: Pace = CATCH_UP_TRIGGER, frame: str = "1W"
) -> TableStream:
    """Publish the token graph of a trailing time frame after each batch, expiring older lines.

    Each batch recomputes only the days in which lines were inserted or deleted, then sums the
    daily counts.
    """
    spark = tables.spark
    lines_df = tables.stream("route_lines", pace.files_per_batch)
    day_expr = _block_partition_expr("block_number", 1)
    lines_table = StoredTable(
        spark, f"{folder}/lines", SHORT_ROUTE_LOG_LAYOUT.schema, day_expr
    )
    daily_pairs_table = StoredTable(
        spark, f"{folder}/daily_pairs", f"day bigint, {GRAPH_SCHEMA}", "day"
    )
    graph_table = StoredTable(spark, f"{folder}/graph", GRAPH_SCHEMA)

    def publish_graph(batch_df: DataFrame, _batch_id: int) -> None:
        latest_day_df = lines_table.read(sorted(lines_table.folders(), key=int)[-1:])
        blocks_df = route_log.parse_valid_lines(batch_df).unionByName(
            latest_day_df, allowMissingColumns=True
        )
        latest_block = blocks_df.agg(F.max("block_number")).collect()[0][0]
        if latest_block is None:
            return
        frame_start = latest_block - route_log.TIME_FRAME_BLOCKS[frame]
        swaps = route_log.parse_distinct_swaps(batch_df).filter(
            col("block_number") >= frame_start
        )
        lines_table.insert_missing(swaps, LINE_KEY)
        lines_table.delete_below("block_number", frame_start)

        changed_days = lines_table.changed_partitions(
            daily_pairs_table.notes.get("lines_version", 0)
        )
        changed_lines_df = lines_table.read(changed_days).withColumn(
            "day", expr(day_expr)
        )
        counts_df = token_graph.count_token_pairs(changed_lines_df, ["day"])
        daily_pairs_table.replace(
            counts_df, changed_days, lines_version=lines_table.version
        )
        agg_exprs = F.sum("swap_count").alias("swap_count"), F.max("last_block").alias(
            "last_block"
        )
        with staged(
            daily_pairs_table.read().groupBy(*token_graph.EDGE_KEY).agg(*agg_exprs)
        ) as pairs_df:
            graph_table.replace(token_graph.build_edges(pairs_df))

    return start(
        lines_df,
        folder,
        publish_graph,
        pace,
        lines_table,
        daily_pairs_table,
        graph_table,
    )
