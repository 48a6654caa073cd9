"""Run streaming queries that write to stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from poolflow.sources.stored_table import StoredTable

# Number of previous versions that vacuum retains so in-flight readers can finish.
GRACE_VERSIONS = 4
# Number of same-tier folders in a partition that triggers compaction into one.
MERGE_FAN_IN = 8


class Pace(NamedTuple):
    """The trigger interval (e.g. '1 hour') and the maximum input files per micro-batch."""

    every: str | None = None
    files_per_batch: int | None = None


# Process all available input in one batch, then stop.
CATCH_UP_TRIGGER = Pace()


class TableStream(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    rows: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
    *tables: StoredTable,
) -> TableStream:
    """Start a streaming query that writes to `tables`, the last of which is its output table.

    The checkpoint is stored alongside the tables, since neither is usable alone. Each batch ends
    by compacting small appends and vacuuming, so small files and superseded rows don't accumulate.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(batch_df, batch_id)
        for table in tables:
            table.merge_appends(MERGE_FAN_IN)
            table.vacuum(GRACE_VERSIONS)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(run_batch)
        .trigger(**trigger_options)
        .start()
    )
    return TableStream(query, tables[-1])
