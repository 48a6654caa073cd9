"""Publish the rolling route logs as text segments shared between time frames.

Publishing full logs would rewrite weeks of unchanged lines every hour. Instead, each day is one
segment, which is rewritten only when that day's stored lines change. Each frame has one additional
segment, named after the frame, for its partial first day. An hourly run therefore writes only a few
days of lines regardless of frame length, and one version file updates all frames atomically.

The version file is JSON, so readers do not need Spark: `notes.frames` lists each frame's segments,
oldest first, and `folders` gives their file locations. The files have no header row; the header is
stored in `notes.header`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from poolflow.errors import NotFoundError
from poolflow.sources.route_files import ROUTE_LOG_LAYOUT
from poolflow.sources.stored_table import StoredTable, TextTable

SEGMENTS_PATH = "rolling/segments"
# Retain one previous version, so readers have until the publish after next to finish.
GRACE_VERSIONS = 1


class TimeFrameLog(NamedTuple):
    """A time frame's lines: its partial first day (`edge`), then full `days` of the stored log."""

    edge: DataFrame
    days: Sequence[str]


class LogSegments:
    """Reads and writes the route log segments in a publish directory."""

    def __init__(self, spark: SparkSession, publish_dir: str):
        self._table = TextTable(spark, f"{publish_dir}/{SEGMENTS_PATH}", "segment")

    def exist(self) -> bool:
        """Return whether at least one publish has been committed."""
        return bool(self._table.version)

    def publish(
        self, log_table: StoredTable, day_expr: str, frames: Mapping[str, TimeFrameLog]
    ) -> str:
        """Write each frame's partial first day and the days that changed since the last publish.

        Changes are detected by comparing each day's stored folders, so this also catches up after
        skipped or interrupted publishes.
        """
        source_folders = log_table.folders()
        published_folders = self._table.notes.get("sources", {})
        changed_days = [
            day
            for day in published_folders | source_folders
            if published_folders.get(day) != source_folders.get(day)
        ]
        lines_df = log_table.read(changed_days).select(
            "line_text", expr(day_expr).cast("string")
        )
        for name, frame in frames.items():
            lines_df = lines_df.union(frame.edge.select("line_text", lit(name)))
        self._table.replace(
            lines_df.toDF("line_text", "segment"),
            [*changed_days, *frames],
            header=ROUTE_LOG_LAYOUT.header,
            frames={
                name: [name, *sorted(frame_log.days, key=int)]
                for name, frame_log in frames.items()
            },
            sources=source_folders,
        )
        self._table.vacuum(GRACE_VERSIONS)
        return self._table.root

    def lines(self, frame: str) -> DataFrame:
        """Return the `line_text` rows of a frame's latest published log."""

        def get_segments(notes: dict) -> list[str]:
            if frame not in notes.get("frames", ()):
                raise NotFoundError(
                    f"{frame} has not been published in {self._table.root}"
                )
            return notes["frames"][frame]

        return self._table.read_noted(get_segments)
