"""Route log parsing and sliding-window operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    split,
    when,
)

from poolflow.chain import BLOCKS_PER_DAY, BLOCKS_PER_HOUR
from poolflow.functions.text import trim_whitespace
from poolflow.operators.joins import Dimension
from poolflow.sources.route_files import ROUTE_LOG_LAYOUT, SHORT_ROUTE_LOG_LAYOUT

# Length of each rolling log's time frame, in blocks. Note that '1M' is 42 days.
TIME_FRAME_BLOCKS = {"1D": 7200, "3D": 21600, "1W": 50400, "3W": 151200, "1M": 302400}
UNKNOWN_PROTOCOL = "Unknown"
LINE_DEDUP_COLUMNS = tuple(SHORT_ROUTE_LOG_LAYOUT.columns)


def _with_split_fields(lines: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it runs once per line. As a plain column, the optimizer
    # would inline it into every filter on a field.
    return lines.withColumn("_fields", explode(array(split("line_text", ","))))


def _get_field(column: str) -> Column:
    return get("_fields", ROUTE_LOG_LAYOUT.columns.index(column))


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that have 5 or 9 fields and a numeric block number, trimming `line_text`."""
    parsed_columns = {
        column: coalesce(_get_field(column), lit(""))
        for column in ROUTE_LOG_LAYOUT.columns
    }
    parsed_columns["block_number"] = _get_field("block_number").try_cast("bigint")
    parsed_columns["protocol"] = coalesce(_get_field("protocol"), lit(UNKNOWN_PROTOCOL))
    has_valid_field_count = size("_fields").isin(
        len(SHORT_ROUTE_LOG_LAYOUT.fields), len(ROUTE_LOG_LAYOUT.fields)
    )
    return (
        _with_split_fields(
            lines.withColumn("line_text", trim_whitespace(col("line_text")))
        )
        .filter(
            has_valid_field_count & _get_field("block_number").rlike(r"\A[0-9]{1,18}\z")
        )
        .withColumns(parsed_columns)
        .drop("_fields")
    )


def parse_lines_lenient(lines: DataFrame) -> DataFrame:
    """Extract the contract and tokens from every non-header line with at least five fields."""
    has_min_fields = size("_fields") >= len(SHORT_ROUTE_LOG_LAYOUT.fields)
    return (
        _with_split_fields(lines)
        .filter(
            has_min_fields & (_get_field("tx_hash") != ROUTE_LOG_LAYOUT.headings[0])
        )
        .select(
            *(
                _get_field(c).alias(c)
                for c in ("contract", "input_token", "output_token")
            )
        )
    )


def parse_distinct_swaps(lines: DataFrame) -> DataFrame:
    """Return the first five fields of the valid lines, deduplicated."""
    return parse_valid_lines(lines).select(*LINE_DEDUP_COLUMNS).distinct()


def max_block_subquery(parsed_lines: DataFrame) -> Column:
    """Return the maximum block number of the parsed lines as a scalar subquery."""
    return parsed_lines.select(F.max("block_number")).scalar()


def is_fresh() -> Column:
    """Check whether a line comes from the latest hourly fetch."""
    return col("folder") == "fresh"


def has_protocol() -> Column:
    """Check whether a parsed line has a known swap protocol."""
    return ~col("protocol").isin("", UNKNOWN_PROTOCOL)


def frames_covering_age(
    age: Column, frames: Mapping[str, int] = TIME_FRAME_BLOCKS
) -> Column:
    """Return the names of the time frames that span at least `age` blocks."""
    return array_compact(
        array(*(when(age <= span, name) for name, span in frames.items()))
    )


def format_route_lines(swaps: DataFrame) -> DataFrame:
    """Serialize each routed swap to `line_text`, leaving fields empty for missing columns."""
    fields = [
        col(name) if name in swaps.columns else lit("")
        for name in ROUTE_LOG_LAYOUT.columns
    ]
    return swaps.withColumn("line_text", concat_ws(",", *fields))


def get_refetched_transactions(fresh_lines: DataFrame) -> Dimension:
    """Return the distinct `tx_hash` values in the latest hourly fetch, flagged as `refetched`."""
    tx_hashes = fresh_lines.select("tx_hash").distinct()
    return Dimension.measure(tx_hashes.withColumn("refetched", lit(True)))


def with_slide_action(parsed_lines: DataFrame, frame_blocks: int) -> DataFrame:
    """Add each line's `action` for a window slide that evicts only the most recently expired hour.

    Older lines left over from skipped runs are flagged as 'stale' but are not evicted.
    """
    blocks_before_start = (
        max_block_subquery(parsed_lines) - frame_blocks - col("block_number")
    )
    action = (
        when(is_fresh(), "added")
        .when(col("_below_start").between(1, BLOCKS_PER_HOUR), "evicted")
        .when(col("refetched"), "replaced")
        .when(col("_below_start") > BLOCKS_PER_HOUR, "stale")
        .otherwise("kept")
    )
    return (
        get_refetched_transactions(parsed_lines.filter(is_fresh()))
        .join(parsed_lines, "tx_hash", "left")
        .withColumn("_below_start", blocks_before_start)
        .select(*parsed_lines.columns, action.alias("action"))
    )


def hour_start_block() -> Column:
    """Round `block_number` down to the first block of its hourly bucket."""
    block = col("block_number")
    return block - block % BLOCKS_PER_HOUR


def explode_day_windows(hourly_df: DataFrame) -> DataFrame:
    """Explode each row into the 24 one-day sliding windows that contain its `hour_start`."""
    hour_start = col("hour_start")
    window_starts = sequence(
        hour_start - (BLOCKS_PER_DAY - BLOCKS_PER_HOUR),
        hour_start,
        lit(BLOCKS_PER_HOUR),
    )
    return hourly_df.withColumn("window_start", explode(window_starts))


def count_hourly_swaps(swaps: DataFrame) -> DataFrame:
    """Count swaps per contract and hour."""
    grouped = swaps.groupBy(hour_start_block().alias("hour_start"), "contract")
    return grouped.agg(count("*").alias("swap_count"))


def count_sliding_window_swaps(hourly_counts: DataFrame) -> DataFrame:
    """Sum hourly swap counts per contract over one-day windows that slide by one hour."""
    return (
        explode_day_windows(hourly_counts)
        .withColumn("window_end", col("window_start") + BLOCKS_PER_DAY)
        .groupBy("window_start", "window_end", "contract")
        .agg(F.sum("swap_count").alias("swap_count"))
    )
