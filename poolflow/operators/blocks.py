"""Conversions between block numbers, timestamps and dates."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from poolflow.chain import (
    ALL_BLOCKS,
    BLOCK_SECONDS,
    BLOCKS_PER_DAY,
    NO_BLOCKS,
    BlockRange,
    ChainHead,
)
from poolflow.functions.dates import SECONDS_PER_DAY, utc_day
from poolflow.functions.numbers import zero_if_null, integer_divide
from poolflow.operators.joins import Dimension
from poolflow.sources.tables import create_local_df

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
HEADER_BYTES = 16


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value, which is time zone independent, to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def _aggregate_chain_head(headers: DataFrame) -> DataFrame:
    return headers.agg(
        F.max("block_number").alias("block"),
        max_by(unix_micros("block_time"), "block_number").alias("micros"),
    )


def get_chain_head(headers: DataFrame) -> ChainHead | None:
    """Return the latest block that has a header, or None if there are no headers."""
    block, micros = _aggregate_chain_head(headers).collect()[0]
    return None if block is None else ChainHead(block, from_micros(micros))


def get_latest_block_time(df: DataFrame) -> datetime | None:
    """Return the maximum `block_time` in UTC, or None if the DataFrame is empty."""
    return from_micros(df.agg(unix_micros(F.max("block_time"))).collect()[0][0])


def with_block_time(
    logs: DataFrame, headers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each log's `block_time`. An inner join drops the logs whose block has no header."""
    # Duplicate headers grow with traffic, but the block span bounds the number of distinct blocks.
    block_span = F.max("block_number") - F.min("block_number") + 1
    max_block_count = headers.agg(least(count("*"), block_span)).collect()[0][0]
    block_times = headers.select("block_number", "block_time").distinct()
    return Dimension.of_size(
        block_times, max_block_count, max_block_count * HEADER_BYTES
    ).join(logs, "block_number", how)


def with_block_day(
    logs: DataFrame, headers: DataFrame, date_column: str = "metric_date"
) -> DataFrame:
    """Add the UTC date of each log's block, dropping the logs whose block has no header."""
    logs_with_time = with_block_time(logs, headers, "inner")
    return logs_with_time.withColumn(date_column, utc_day(col("block_time"))).drop(
        "block_time"
    )


def _get_first_block_per_day(headers: DataFrame) -> DataFrame:
    return headers.groupBy(utc_day(col("block_time")).alias("block_date")).agg(
        F.min("block_number").alias("first_block"),
        min_by("block_time", "block_number").alias("first_block_time"),
    )


def build_day_block_index(headers: DataFrame) -> DataFrame:
    """Return each day's first block and its chain-head estimate, including days without headers."""
    first_blocks = _get_first_block_per_day(headers)
    calendar = first_blocks.agg(
        sequence(F.min("block_date"), F.max("block_date")).alias("days")
    ).select(explode("days").alias("block_date"))
    head = _aggregate_chain_head(headers).select(struct("block", "micros")).scalar()
    midnight_micros = unix_date("block_date").cast("bigint") * (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    estimated_block = head["block"] + floor(
        (midnight_micros - head["micros"]) / (BLOCK_SECONDS * MICROS_PER_SECOND)
    )

    # There is only one row per calendar day, so an unpartitioned window is safe.
    backfill_window = Window.orderBy(desc("block_date"))
    return (
        calendar.join(first_blocks, "block_date", "left")
        .select(
            "block_date",
            F.min("first_block").over(backfill_window).alias("first_block"),
            min_by("first_block_time", "first_block")
            .over(backfill_window)
            .alias("first_block_time"),
        )
        .withColumn("estimated_block", estimated_block)
        .withColumn("drift_blocks", col("estimated_block") - col("first_block"))
    )


def get_observed_day_ranges(
    headers: DataFrame, days: Sequence[date], num_blocks: int = BLOCKS_PER_DAY
) -> dict[date, BlockRange]:
    """Map each day to `num_blocks` blocks from the first header at or after its midnight, if any."""
    if not days:
        return {}
    recent_headers = headers.filter(
        col("block_time") >= datetime.combine(min(days), time.min, UTC)
    )
    first_blocks = (
        _get_first_block_per_day(recent_headers)
        .select("block_date", "first_block")
        .collect()
    )
    ranges = {}
    for day in days:
        if candidate_blocks := [
            block for block_date, block in first_blocks if block_date >= day
        ]:
            ranges[day] = BlockRange.starting_at(min(candidate_blocks), num_blocks)
    return ranges


def estimate_day_ranges(
    head: ChainHead | None, days: Sequence[date]
) -> dict[date, BlockRange]:
    """Estimate each day's block range from the chain head. The ranges never overlap."""
    if head is None:
        return {}
    return {
        day: BlockRange.starting_at(head.estimate_block(day), BLOCKS_PER_DAY)
        for day in days
    }


def get_block_range_for_days(headers: DataFrame, days: DataFrame) -> BlockRange:
    """Return the smallest range covering all headers on `days`, a DataFrame with one date column."""
    daily_ranges = headers.groupBy(utc_day(col("block_time")).alias("day")).agg(
        F.min("block_number").alias("first"), F.max("block_number").alias("last")
    )
    matched_ranges = daily_ranges.join(days.toDF("day"), "day", "left_semi")
    first_block, last_block = matched_ranges.agg(
        F.min("first"), F.max("last")
    ).collect()[0]
    return NO_BLOCKS if first_block is None else BlockRange(first_block, last_block)


def expand_to_whole_days(headers: DataFrame, block_range: BlockRange) -> BlockRange:
    """Expand a block range to fully cover every day for which it contains a header."""
    if block_range == ALL_BLOCKS:
        return block_range
    days = (
        headers.filter(block_range.holds())
        .select(utc_day(col("block_time")))
        .distinct()
    )
    full_day_range = get_block_range_for_days(headers, days)
    if full_day_range == NO_BLOCKS:
        return block_range
    return BlockRange(
        min(full_day_range.first, block_range.first),
        max(full_day_range.last, block_range.last),
    )


def build_range_scan_filter(ranges: Sequence[BlockRange]) -> Column:
    """Build a scan filter that covers all ranges and skips gaps of a day or more between them."""
    merged: list[BlockRange] = []
    for block_range in sorted(ranges):
        if merged and block_range.first - merged[-1].last < BLOCKS_PER_DAY:
            merged[-1] = BlockRange(
                merged[-1].first, max(merged[-1].last, block_range.last)
            )
        else:
            merged.append(block_range)
    return reduce(or_, (block_range.holds() for block_range in merged), lit(False))


def join_day_ranges(logs: DataFrame, ranges: Mapping[date, BlockRange]) -> DataFrame:
    """Return one row per log and day whose range contains it, with the day as `swap_date`.

    Each range is assigned to the day-sized buckets it overlaps, which turns the range join into
    an equi-join against a lookup table of about two rows per requested day.
    """
    bucketed_ranges = [
        (bucket, day, block_range.first, block_range.last)
        for day, block_range in ranges.items()
        for bucket in range(
            block_range.first // BLOCKS_PER_DAY, block_range.last // BLOCKS_PER_DAY + 1
        )
    ]
    schema = "_bucket bigint, swap_date date, _first bigint, _last bigint"
    return (
        logs.withColumn("_bucket", floor(col("block_number") / BLOCKS_PER_DAY))
        .join(
            broadcast(create_local_df(logs.sparkSession, bucketed_ranges, schema)),
            "_bucket",
        )
        .filter(col("block_number").between(col("_first"), col("_last")))
        .select("swap_date", *logs.columns)
    )


def _batch_number(block_range: BlockRange, size: int) -> Column:
    offset = greatest(col("block_number"), lit(block_range.first)) - block_range.first
    return (integer_divide(offset, size) + 1).cast("int")


def _batch_bounds(
    batch_number: Column, block_range: BlockRange, size: int
) -> tuple[Column, Column]:
    first_block = (batch_number.cast("bigint") - 1) * size + block_range.first
    return first_block, least(first_block + (size - 1), lit(block_range.last))


def _generate_batch_numbers(
    df: DataFrame, block_range: BlockRange, size: int
) -> DataFrame:
    num_batches = len(range(block_range.first, block_range.last + 1, size))
    batch_numbers = df.sparkSession.range(1, num_batches + 1, numPartitions=1)
    return batch_numbers.select(col("id").cast("int").alias("batch_number"))


def build_batch_plan(swaps: DataFrame, block_range: BlockRange, size: int) -> DataFrame:
    """Split a range into batches of `size` blocks and count the swaps and pools in each."""
    batch_counts = (
        swaps.filter(block_range.holds())
        .groupBy(_batch_number(block_range, size).alias("batch_number"))
        .agg(count("*").alias("swaps"), count_distinct("pool_address").alias("pools"))
    )
    first_block, last_block = _batch_bounds(col("batch_number"), block_range, size)
    return (
        _generate_batch_numbers(swaps, block_range, size)
        .join(batch_counts, "batch_number", "left")
        .select(
            "batch_number",
            first_block.alias("from_block"),
            last_block.alias("to_block"),
            zero_if_null("swaps").alias("swap_count"),
            zero_if_null("pools").alias("pool_count"),
            F.sum(zero_if_null("swaps"))
            .over(Window.orderBy("batch_number"))
            .alias("running_swaps"),
        )
    )


def with_batch_time(
    logs: DataFrame, headers: DataFrame, block_range: BlockRange, size: int
) -> DataFrame:
    """Add `batch_time`: the time of the last header at or before the midpoint of the log's batch."""
    block = col("block_number")
    batch_number = _batch_number(block_range, size)
    first_block, last_block = _batch_bounds(batch_number, block_range, size)
    first_eligible_batch = batch_number + (
        block > integer_divide(first_block + last_block, 2)
    ).cast("int")
    latest_header_times = (
        headers.filter(block <= block_range.last)
        .groupBy(first_eligible_batch.alias("batch_number"))
        .agg(max_by("block_time", block).alias("block_time"))
    )
    # The parameters bound the batch count, so the unpartitioned window and the broadcast are safe.
    forward_filled_time = last("block_time", ignorenulls=True).over(
        Window.orderBy("batch_number")
    )
    batch_times = (
        _generate_batch_numbers(logs, block_range, size)
        .join(latest_header_times, "batch_number", "left")
        .select("batch_number", forward_filled_time.alias("batch_time"))
    )
    batched_logs = logs.filter(block_range.holds()).withColumn(
        "batch_number", batch_number
    )
    return batched_logs.join(broadcast(batch_times), "batch_number").drop(
        "batch_number"
    )


def with_sample_time(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Add `sample_block` and `sample_time` from the nearest of the logs' min, median and max block.

    The logs are scanned twice. The median is computed from per-block counts, so the logs should
    come from a bounded block range.
    """
    upper_median = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY block_number DESC)"
    )
    block_stats = logs.agg(
        F.min("block_number"), upper_median.cast("bigint"), F.max("block_number")
    )
    sample_blocks = low, mid, high = [block or 0 for block in block_stats.collect()[0]]
    block_times = headers.select("block_number", unix_micros("block_time"))
    micros_by_block = dict(
        block_times.filter(col("block_number").isin(sample_blocks)).distinct().collect()
    )

    def select_nearest(
        low_value: int | None, mid_value: int | None, high_value: int | None
    ) -> Column:
        doubled_block = col("block_number") * 2
        nearest_value = when(doubled_block <= low + mid, low_value).when(
            doubled_block <= mid + high, mid_value
        )
        return nearest_value.otherwise(high_value).cast("bigint")

    sample_time = timestamp_micros(
        select_nearest(*map(micros_by_block.get, sample_blocks))
    )
    return logs.withColumns(
        {"sample_block": select_nearest(*sample_blocks), "sample_time": sample_time}
    )
