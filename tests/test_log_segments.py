"""Tests for segmented rolling logs: hourly publishing and the data visible to readers."""

import json
from pathlib import Path

import pytest

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.jobs.rolling_graphs import RouteState, published_log, refresh_token_graphs
from poolflow.jobs.storage_upkeep import storage_report
from poolflow.operators.route_log import TIME_FRAME_BLOCKS
from poolflow.sources.log_segments import SEGMENTS_PATH, TimeFrameLog, LogSegments
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal
from tests.made_up import day, make_route_line, route_lines

NOW = 1_000_000


def make_route_lines(block_by_tx: dict[int, int]) -> list[str]:
    return sorted(
        make_route_line(tx, "c", "a", "b", block) for tx, block in block_by_tx.items()
    )


def read_without_spark(publish_dir: str, time_frame: str) -> list[str]:
    root = Path(publish_dir, SEGMENTS_PATH)
    manifest = json.loads(max(root.glob("versions/*.json")).read_text())
    segments = manifest["notes"]["frames"][time_frame]
    folders = (
        folder for name in segments for folder in manifest["folders"].get(name, ())
    )
    files = (file for folder in folders for file in (root / folder).glob("part-*"))
    return sorted(line for file in files for line in file.read_text().splitlines())


@pytest.fixture
def refresh(spark, tables_of, out):
    """Return a function that runs one hourly refresh as an independent scheduled run."""

    def run_refresh(rolling_txs: dict, new_txs: dict, in_segments: bool = True) -> None:
        lines_df = tables_of(
            route_lines=route_lines(
                make_route_lines(rolling_txs), make_route_lines(new_txs)
            )
        ).route_lines
        refresh_token_graphs(
            lines_df, RouteState(spark, f"{out}/state"), out, day(0), in_segments
        )

    return run_refresh


def test_refresh_publishes_all_time_frames_atomically_and_prunes_partitions(
    spark, refresh, out, partitions_read, stop_once_at
):
    def assert_published(stored_txs: dict, new_txs: dict, latest_block: int) -> None:
        for time_frame, span in TIME_FRAME_BLOCKS.items():
            txs_in_window = {
                tx: block
                for tx, block in stored_txs.items()
                if block >= latest_block - span
            }
            assert read_without_spark(out, time_frame) == make_route_lines(
                txs_in_window | new_txs
            )

    stored_txs = {tx: NOW - 1000 * tx for tx in range(303)}
    # Transaction 100 is re-fetched, and 901 is older than every time frame.
    new_txs = {100: NOW + 500, 900: NOW + 800, 901: 5}
    refresh(stored_txs, {})
    partitions_read.clear()
    stop_once_at(SEGMENTS_PATH)
    with pytest.raises(InterruptedError):
        refresh({}, new_txs)
    assert_published(stored_txs, {}, NOW)

    refresh({}, new_txs)
    assert_published(stored_txs, new_txs, NOW + 800)
    required_blocks = [
        NOW,
        NOW + 800,
        stored_txs[100],
        stored_txs[302],
        *(NOW + 800 - n for n in TIME_FRAME_BLOCKS.values()),
    ]
    assert partitions_read["route_log"] <= {
        str(block // 7200) for block in required_blocks
    }
    lines_df = published_log(spark, out, "3W").select("line_text")
    assert_rows_equal(lines_df, zip(read_without_spark(out, "3W")))
    with pytest.raises(InvalidInputError, match="has segments"):
        refresh({}, new_txs, in_segments=False)


def test_segmented_publish_rejects_directory_with_unsegmented_logs(refresh, out):
    Path(out, "rolling/route_log_1D.csv").mkdir(parents=True)
    with pytest.raises(InvalidInputError, match="has whole logs"):
        refresh({1: NOW}, {})


def test_run_deletes_its_superseded_segments_after_reader_grace_period(spark, out):
    schema = "line_text string, day int"
    log_table = StoredTable(spark, f"{out}/log", schema, "day")
    segments = LogSegments(spark, out)
    with pytest.raises(NotFoundError, match="not been published"):
        segments.lines("all")
    for day_index in range(3):
        log_table.replace(
            create_local_df(spark, [(f"line\r{day_index}", day_index)], schema)
        )
        segments.publish(
            log_table,
            "day",
            {"all": TimeFrameLog(log_table.read(()), [str(day_index)])},
        )
    assert_rows_equal(segments.lines("all"), [("line\r2",)])
    report_df = storage_report(spark, f"{out}/rolling").select(
        "partition_name", "state", "row_count"
    )
    assert_rows_equal(report_df, [("1", "dead", 1), ("2", "live", 1)])
