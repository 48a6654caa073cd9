"""Watermarking that bounds streaming state without dropping late rows.

Event time is derived from the block number. Spark evicts state older than its watermark and
silently drops late rows. Each stream therefore sends its input down two branches: a stateful
branch and an unmodified passthrough branch. Each batch takes the rows guaranteed to be on time
from the stateful branch, and reconciles the rest exactly against the data already stored.

Spark's watermark is the maximum, over all batches, of the highest block minus the delay. A stream
records the same value in its table's commit metadata as its *horizon*, so it never needs to read
Spark's own watermark. The delay can therefore change between runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from poolflow.chain import BLOCK_SECONDS, BLOCKS_PER_DAY
from poolflow.functions.numbers import integer_divide

EVENT_TIME_COLUMN = "event_time"
# Higher block numbers would overflow a timestamp, so they always use the passthrough branch.
MAX_EVENT_TIME_BLOCK = 10**10


def blocks_to_interval(num_blocks: int) -> str:
    """Convert a block count to an event-time interval string."""
    return f"{num_blocks * BLOCK_SECONDS} seconds"


def event_time_to_block(event_time: Column) -> Column:
    """Convert an event time to its block number."""
    return integer_divide(unix_seconds(event_time), BLOCK_SECONDS)


def is_on_time(horizon: int) -> Column:
    """Match rows that stateful operators are guaranteed to accept, given the previous horizon."""
    return col("block_number").between(horizon + 1, MAX_EVENT_TIME_BLOCK)


def union_stateful_and_passthrough(
    stateful_df: DataFrame, passthrough_df: DataFrame
) -> DataFrame:
    """Union both branches, flagging rows from the stateful one with `from_state`."""
    flagged_df = passthrough_df.withColumn("from_state", lit(False))
    return flagged_df.unionByName(stateful_df.withColumn("from_state", lit(True)), True)


@dataclass(frozen=True)
class Watermark:
    """Block-based watermark: rows up to `delay` blocks behind the highest seen are on time."""

    delay: int = BLOCKS_PER_DAY

    def first_arrivals(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate on-time rows and add `event_time`. `keys` must include the block number."""
        event_time = timestamp_seconds(col("block_number") * BLOCK_SECONDS)
        timestamped_df = df.filter(is_on_time(0)).withColumn(
            EVENT_TIME_COLUMN, event_time
        )
        watermarked_df = timestamped_df.withWatermark(
            EVENT_TIME_COLUMN, blocks_to_interval(self.delay)
        )
        return watermarked_df.dropDuplicatesWithinWatermark(list(keys))

    def horizon(self, previous_horizon: int) -> Column:
        """Return an aggregate expression for the horizon after a batch. The horizon starts at 0."""
        max_block = F.max(when(is_on_time(0), col("block_number")))
        return greatest(max_block - self.delay, lit(previous_horizon))
