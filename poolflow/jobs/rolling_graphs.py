"""Hourly maintenance of the rolling route logs and their token graphs.

The five time frames share one stored log, partitioned by day and covering the longest frame. Each
hourly run rewrites only the partitions in which it replaces or evicts lines, and recomputes only
those days in the daily pair counts table. A frame's graph is built from the counts of its full days
plus the lines of its partial first day. The rest of the log is read only to publish single-file
logs; with `in_segments`, it is not read at all.
"""

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    expr,
    lit,
    map_from_arrays,
    when,
)

from poolflow.chain import BLOCKS_PER_DAY, BLOCKS_PER_HOUR, BlockRange
from poolflow.days import utc_now
from poolflow.errors import InvalidInputError
from poolflow.functions.numbers import zero_if_null
from poolflow.jobs.result import JobResult, finish_job, stopped
from poolflow.jobs.routes import GRAPH_FILE, LOG_FILE
from poolflow.operators import route_log, routing, token_graph
from poolflow.operators.route_log import TIME_FRAME_BLOCKS
from poolflow.session import run_concurrently
from poolflow.sources.indexed_table import IndexedTable, IndexSpec
from poolflow.sources.log_segments import TimeFrameLog, LogSegments
from poolflow.sources.publishing import publish, resolve_published_path
from poolflow.sources.route_files import (
    TOKEN_GRAPH_LAYOUT,
    read_route_lines,
    write_route_log,
)
from poolflow.sources.scratch import materialize, staged
from poolflow.sources.storage import Storage
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables, create_empty_df, create_local_df

SNAPSHOT_FRAME = "1D"
LONGEST_FRAME = max(TIME_FRAME_BLOCKS.values())
DAY_EXPR = f"block_number div {BLOCKS_PER_DAY}"

LOG_SCHEMA = """
    line_text string, tx_hash string, contract string, input_token string, output_token string,
    block_number bigint, protocol string"""
LOG_INDEXES = IndexSpec(keys={"transaction": ["tx_hash"]})
PAIRS_SCHEMA = """
    day bigint, names_protocol boolean, node1 string, node2 string, contract string,
    swap_count bigint"""
GRAPH_SCHEMA = """
    frame string, node1 string, node2 string, contract string, label string, swap_count bigint,
    log_lines bigint, min_txns bigint"""
PROGRESS_SCHEMA = "last_block bigint"


def _block_to_day(block: int) -> int:
    """Compute `DAY_EXPR` for a single block, truncating towards zero like Spark's `div`."""
    return block // BLOCKS_PER_DAY if block >= 0 else -(-block // BLOCKS_PER_DAY)


class RouteState:
    """Persistent state: the route log, daily pair counts, frame graphs and last extracted block."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = IndexedTable(
            spark,
            f"{folder}/route_log",
            LOG_SCHEMA,
            DAY_EXPR,
            LOG_INDEXES,
            sort_by="block_number",
        )
        self.pairs = StoredTable(
            spark, f"{folder}/daily_pairs", PAIRS_SCHEMA, "day div 7"
        )
        self.graphs = StoredTable(spark, f"{folder}/frame_graphs", GRAPH_SCHEMA)
        self.progress = StoredTable(spark, f"{folder}/progress", PROGRESS_SCHEMA)
        # Cache one instance per publish directory: each can only clean up the segments it wrote.
        self.segments_in = cache(partial(LogSegments, spark))

    def days(self, predicate: Callable[[int], bool]) -> list[str]:
        """Return the log's day partitions that match the predicate."""
        return [day for day in self.log.folders() if predicate(int(day))]

    def lines_of(self, predicate: Callable[[int], bool]) -> DataFrame:
        """Read the stored lines of the days that match the predicate."""
        return self.log.read(self.days(predicate))

    def recount_changed_days(self) -> int:
        """Recompute pair counts for the days that changed in the log and return the number of days.

        The counts record the log version they reflect, so the next run recovers from an interruption.
        """
        changed_partitions = self.log.changed_partitions(
            self.pairs.notes.get("log_version", 0)
        )
        if days := list(map(int, changed_partitions)):
            weeks = {str(int(day / 7)) for day in days}
            is_stale = col("day").isin(days)
            lines = self.log.read(changed_partitions).withColumn("day", expr(DAY_EXPR))
            pair_counts = token_graph.count_pairs_by_protocol_flag(lines, "day")
            self.pairs.replace_where(
                is_stale, pair_counts, weeks, log_version=self.log.version
            )
        return len(days)

    def vacuum(self) -> None:
        """Delete the files superseded by this run's own writes."""
        for table in (self.log, self.pairs, self.graphs, self.progress):
            table.vacuum()


def _rolling_file_names(frame: str) -> tuple[str, str]:
    if frame not in TIME_FRAME_BLOCKS:
        raise InvalidInputError(
            f"the frame must be one of {', '.join(TIME_FRAME_BLOCKS)}"
        )
    return f"rolling/route_log_{frame}.csv", f"rolling/token_graph{frame}.csv"


def published_log(spark: SparkSession, publish_dir: str, frame: str) -> DataFrame:
    """Read the valid lines of a frame's published log. Safe to call while it is being replaced."""
    (name, _), segments = _rolling_file_names(frame), LogSegments(spark, publish_dir)
    if segments.exist():
        return route_log.parse_valid_lines(segments.lines(frame))
    path = resolve_published_path(Storage(spark), publish_dir, name)
    return route_log.parse_valid_lines(read_route_lines(spark, path)).drop(
        "line_id", "folder"
    )


def published_graph(spark: SparkSession, publish_dir: str, frame: str) -> DataFrame:
    """Read a frame's published token graph. Safe to call while it is being replaced."""
    path = resolve_published_path(
        Storage(spark), publish_dir, _rolling_file_names(frame)[1]
    )
    return TOKEN_GRAPH_LAYOUT.read(spark, [path])


def _get_frame_pair_counts(
    state: RouteState, start_blocks: dict[str, int], pinned_lines: DataFrame
) -> DataFrame:
    """Return the pair counts for each frame, given the frames' start blocks."""

    def build_frames_column(condition: Callable[[int], Column]) -> dict[str, Column]:
        frame_names = (
            when(condition(start), frame) for frame, start in start_blocks.items()
        )
        return {"frames": array_compact(array(*frame_names))}

    block = col("block_number")
    first_days = set(map(_block_to_day, start_blocks.values()))
    full_day_counts = state.pairs.read().withColumns(
        build_frames_column(lambda start: col("day") > _block_to_day(start))
    )
    boundary_lines = state.lines_of(lambda day: day in first_days).withColumns(
        build_frames_column(
            lambda start: (expr(DAY_EXPR) == _block_to_day(start)) & (block >= start)
        )
    )
    lines = boundary_lines.union(
        pinned_lines.withColumns(build_frames_column(lambda start: block < start))
    )
    counts = token_graph.count_pairs_by_protocol_flag(lines, "frames").unionByName(
        full_day_counts.drop("day")
    )
    return token_graph.sum_pair_counts_by_frame(counts)


def _get_frame_log(
    state: RouteState, start_block: int, pinned_lines: DataFrame
) -> TimeFrameLog:
    block = col("block_number")
    first_day = _block_to_day(start_block)
    boundary_lines = (
        state.log.read([str(first_day)])
        .filter(block >= start_block)
        .union(pinned_lines.filter(block < start_block))
    )
    return TimeFrameLog(boundary_lines, state.days(lambda day: day > first_day))


def _validate_log_layout(
    state: RouteState, publish_dir: str | None, in_segments: bool
) -> None:
    """Reject a directory that has logs in the other layout, which readers would treat as current."""
    if publish_dir is None:
        return
    storage = Storage(state.log.spark)
    log_names = (_rolling_file_names(frame)[0] for frame in TIME_FRAME_BLOCKS)
    if in_segments and any(
        storage.exists(f"{publish_dir}/{name}") for name in log_names
    ):
        raise InvalidInputError(
            f"{publish_dir} has whole logs; publish segments in another folder"
        )
    if not in_segments and state.segments_in(publish_dir).exist():
        raise InvalidInputError(
            f"{publish_dir} has segments; publish whole logs in another folder"
        )


def _rebuild_and_publish(
    state: RouteState,
    current_block: int,
    pinned_lines: DataFrame,
    publish_dir: str | None,
    run_date: date | None,
    in_segments: bool,
) -> tuple[DataFrame, dict]:
    """Store and publish every frame's graph. All frames include `pinned_lines`, regardless of age."""
    spark = pinned_lines.sparkSession
    start_blocks = {
        frame: current_block - span for frame, span in TIME_FRAME_BLOCKS.items()
    }
    report = {
        "current_block": current_block,
        "recounted_days": state.recount_changed_days(),
    }
    with staged(
        _get_frame_pair_counts(state, start_blocks, pinned_lines)
    ) as pair_counts:
        by_frame = pair_counts.groupBy("frame").agg(
            F.sum("swap_count"), bool_or("names_protocol")
        )
        totals = by_frame.collect()
        line_counts = dict.fromkeys(TIME_FRAME_BLOCKS, 0) | {
            frame: count for frame, count, _ in totals
        }
        line_count_map = map_from_arrays(
            lit(list(line_counts)), lit(list(line_counts.values()))
        )
        log_lines = line_count_map[col("frame")].cast("bigint")
        graphs = materialize(
            token_graph.build_edges(pair_counts, ["frame"]).withColumn(
                "log_lines", log_lines
            )
        )
    frames_with_protocol = {frame for frame, _, has_protocol in totals if has_protocol}

    def make_log_publisher(frame: str, name: str) -> Callable[[], str]:
        lines = state.log.read(frame_logs[frame].days).union(frame_logs[frame].edge)
        write = partial(
            write_route_log, lines, names_protocol=frame in frames_with_protocol
        )
        return partial(publish, Storage(spark), write, publish_dir, name)

    def make_graph_publisher(frame: str, name: str) -> Callable[[], str]:
        write = partial(TOKEN_GRAPH_LAYOUT.write, graphs.filter(col("frame") == frame))
        return partial(publish, Storage(spark), write, publish_dir, name)

    write_tasks = [partial(state.graphs.replace, graphs)]
    if publish_dir is not None:
        frame_logs = {
            frame: _get_frame_log(state, start, pinned_lines)
            for frame, start in start_blocks.items()
        }
        if in_segments:
            write_tasks.append(
                partial(
                    state.segments_in(publish_dir).publish,
                    state.log,
                    DAY_EXPR,
                    frame_logs,
                )
            )
        else:
            write_tasks += [
                make_log_publisher(frame, _rolling_file_names(frame)[0])
                for frame in TIME_FRAME_BLOCKS
            ]
        write_tasks += [
            make_graph_publisher(frame, _rolling_file_names(frame)[1])
            for frame in TIME_FRAME_BLOCKS
        ]
        snapshot_date = run_date or utc_now().date()
        write_tasks.append(
            make_log_publisher(SNAPSHOT_FRAME, f"logs/{snapshot_date}-{LOG_FILE}")
        )
        write_tasks.append(
            make_graph_publisher(SNAPSHOT_FRAME, f"graphs/{snapshot_date}-{GRAPH_FILE}")
        )
    _, *published_paths = run_concurrently(spark, write_tasks)
    state.vacuum()
    return graphs, report | {"lines": line_counts, "published": published_paths}


def refresh_token_graphs(
    lines: DataFrame,
    state: RouteState,
    publish_dir: str | None,
    run_date: date | None = None,
    in_segments: bool = False,
) -> JobResult:
    """Upsert an hour's 'fresh' lines into the rolling logs, rebuild the graphs and publish both.

    An empty state is initialized from the 'rolling' lines. All lines before a frame's start block
    are evicted, so skipped runs leave no stale data; only fresh lines appear in every frame
    regardless of age. Fresh lines replace stored lines of the same transaction, which the log's
    index finds in any block, so the refresh is idempotent. Without a `publish_dir`, only the state
    is updated. Logs are published as single files, or as `LogSegments` if `in_segments` is set.
    """
    _validate_log_layout(state, publish_dir, in_segments)
    block = col("block_number")
    parsed_lines = route_log.parse_valid_lines(lines)
    latest_day_lines = state.log.read(sorted(state.log.folders(), key=int)[-1:])
    block_numbers = parsed_lines.select(block).union(latest_day_lines.select(block))
    current_block = block_numbers.agg(zero_if_null(F.max(block))).collect()[0][0]
    start_block = current_block - LONGEST_FRAME
    columns = latest_day_lines.columns

    fresh_lines = materialize(parsed_lines.filter(route_log.is_fresh()).select(columns))
    refetched_txns = route_log.get_refetched_transactions(fresh_lines)

    def get_retained_lines(df: DataFrame) -> DataFrame:
        return refetched_txns.join(
            df.filter(block >= start_block), "tx_hash", "left_anti"
        )

    if state.log.version:
        oldest_days = state.days(lambda day: day <= _block_to_day(start_block))
        expired_folders = state.log.locate(
            lambda df: df.filter(block < start_block), oldest_days
        )
        replaced_folders = state.log.find("transaction", fresh_lines).folders
        state.log.rewrite(
            {*expired_folders, *replaced_folders},
            get_retained_lines,
            fresh_lines.filter(block >= start_block),
        )
    else:
        rolling_lines = parsed_lines.filter(col("folder") == "rolling").select(columns)
        state.log.append(
            get_retained_lines(rolling_lines).unionByName(
                fresh_lines.filter(block >= start_block)
            )
        )

    graphs, report = _rebuild_and_publish(
        state, current_block, fresh_lines, publish_dir, run_date, in_segments
    )
    result_df = graphs.select("frame", *TOKEN_GRAPH_LAYOUT.columns, "min_txns")
    return finish_job("token graph refresh", result_df, **report)


def update_routes(
    tables: Tables,
    state: RouteState,
    current_block: int,
    publish_dir: str | None,
    run_date: date | None = None,
    in_segments: bool = False,
) -> JobResult:
    """Extract routed swaps from the raw logs up to a block, advance the rolling logs and publish.

    The first run extracts the entire longest frame. Later runs extract the last hour plus any gap
    left by skipped runs. Stored lines from that point on are overwritten, so an hour can safely be
    rerun. An hour with no swaps still advances the logs and publishes.
    """
    _validate_log_layout(state, publish_dir, in_segments)
    last_block = state.progress.read().agg(F.max("last_block")).collect()[0][0]
    if last_block is not None and last_block > current_block:
        return stopped(
            "route update", f"the logs are at block {last_block}", state.graphs.read()
        )
    start_block = current_block - LONGEST_FRAME
    resume_block = (
        start_block
        if last_block is None
        else min(last_block, current_block - BLOCKS_PER_HOUR) + 1
    )
    extract_range = BlockRange(max(resume_block, start_block), current_block)

    logs = tables.raw_logs.filter(extract_range.holds())
    swaps = routing.routed_swaps(
        logs, tables.pool_contracts, tables.config, within_block=True
    )
    is_retained = BlockRange(start_block, extract_range.first - 1).holds()
    affected_days = state.days(
        lambda day: not _block_to_day(start_block)
        < day
        < _block_to_day(extract_range.first)
    )
    state.log.replace_where(
        ~is_retained, route_log.format_route_lines(swaps), affected_days
    )
    state.progress.replace(
        create_local_df(tables.spark, [(current_block,)], PROGRESS_SCHEMA)
    )

    pinned_lines = create_empty_df(tables.spark, LOG_SCHEMA)
    graphs, report = _rebuild_and_publish(
        state, current_block, pinned_lines, publish_dir, run_date, in_segments
    )
    result_df = graphs.select(
        lit(current_block).cast("bigint").alias("current_block"),
        *("frame", *token_graph.EDGE_KEY, "swap_count", "log_lines", "min_txns"),
    )
    return finish_job(
        "route update", result_df, first_block=extract_range.first, **report
    )
