"""Test that streams match the batch result regardless of micro-batch boundaries and failures."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from poolflow.plans.expected_sql import load_expected_sql
from poolflow.sources.route_files import SHORT_ROUTE_LOG_LAYOUT
from poolflow.sources.stored_table import StoredTable
from poolflow.streaming import route_lines, runner, swap_files, swap_logs
from poolflow.streaming.runner import Pace
from poolflow.streaming.watermarks import Watermark
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.odd_tables import generate_edge_case_rows


@pytest.mark.parametrize(
    ("start", "source", "last_table", "query"),
    [
        (swap_logs.land_swaps, "raw_logs", "swaps", "stream_swap_dedup"),
        (
            swap_logs.keep_daily_metrics,
            "raw_logs",
            "daily_metrics",
            "stream_daily_metrics",
        ),
        (swap_logs.detect_new_pools, "raw_logs", "new_pools", "stream_new_pools"),
        (swap_logs.keep_pool_state, "raw_logs", "pool_state", "stream_pool_state"),
        (
            swap_files.keep_file_metrics,
            "swap_files",
            "daily_metrics",
            "stream_swap_files",
        ),
        (
            route_lines.keep_sliding_activity,
            "route_lines",
            "windows",
            "stream_sliding_activity",
        ),
        (route_lines.keep_token_graph, "route_lines", "graph", "stream_token_graph"),
    ],
)
def test_stream_resumes_after_failure(
    tables_of, out, stop_once_at, start, source, last_table, query
):
    rows = generate_edge_case_rows(seed=1)
    shuffled_rows = Random(6).sample(rows[source], len(rows[source]))
    tables = tables_of(**rows | {source: shuffled_rows[:200]})
    start(tables, out).result()

    for batch in (shuffled_rows[200:-10], shuffled_rows[-10:]):
        made_up.append_parquet_file(tables.data_dir, source, batch)
    stop_once_at(f"{last_table}/versions")
    with pytest.raises(StreamingQueryException, match="stopped at"):
        start(tables, out, Pace(files_per_batch=1)).result()
    result_df = start(tables, out, Pace(files_per_batch=1)).result()

    assert len(list(Path(out, "progress", "sources", "0").glob("[0-9]*"))) == 3
    with connect_duckdb(tables.data_dir) as connection:
        columns = connection.sql(load_expected_sql(query)).columns
    assert_matches_sql(
        result_df.select(columns), load_expected_sql(query), tables.data_dir
    )


def test_late_swap_recomputes_only_affected_pool_day(tables_of, out, monkeypatch):
    pools = [made_up.address(n) for n in (1, 2)]
    blocks = [made_up.get_block_number(d) for d in (0, 1, 70)]
    logs = [
        made_up.v3_swap(pool, b, tx=b, index=n)
        for n, pool in enumerate(pools)
        for b in blocks
    ]
    tables = tables_of(raw_logs=logs, block_headers=made_up.make_block_headers(logs))
    swap_logs.keep_daily_metrics(tables, out).result()

    upserted_rows = []
    monkeypatch.setattr(
        StoredTable,
        "upsert",
        lambda _, rows, keys: upserted_rows.extend(rows.collect()),
    )
    late_log = made_up.v3_swap(pools[0], blocks[0], tx=1)
    unrelated_log = made_up.log(None, pools[1], blocks[1], tx=2)
    made_up.append_parquet_file(tables.data_dir, "raw_logs", [late_log, unrelated_log])
    swap_logs.keep_daily_metrics(tables, out).result()
    assert [row[:3] for row in upserted_rows] == [(pools[0], made_up.day(0), 2)]


def test_stream_vacuums_superseded_versions(tables_of, out, monkeypatch):
    monkeypatch.setattr(runner, "GRACE_VERSIONS", 1)
    tables = tables_of()
    for block in range(4):
        made_up.append_parquet_file(
            tables.data_dir, "raw_logs", [made_up.v3_swap("0xa", block, tx=block)]
        )
    stream = swap_logs.keep_pool_state(tables, out, Pace(files_per_batch=1))
    assert (stream.result().count(), stream.table.usage()[0]) == (1, 2)


def test_stream_compacts_small_files_and_recovers_from_interrupted_compaction(
    tables_of, out, monkeypatch, stop_once_at
):
    monkeypatch.setattr(runner, "MERGE_FAN_IN", 2)
    tables = tables_of(raw_logs=[made_up.v3_swap("0xa", 1, tx=1)])
    for block in range(2, 7):
        made_up.append_parquet_file(
            tables.data_dir, "raw_logs", [made_up.v3_swap("0xa", block, tx=block)]
        )
    stop_once_at("swaps/versions/0000000003")
    with pytest.raises(StreamingQueryException, match="stopped at"):
        swap_logs.land_swaps(tables, out, Pace(files_per_batch=1)).result()

    swaps_df = swap_logs.land_swaps(tables, out, Pace(files_per_batch=1)).result()
    assert_matches_sql(
        swaps_df, load_expected_sql("stream_swap_dedup"), tables.data_dir
    )
    expected_file_count = (
        3  # Two files written before the failure, plus one compacted file.
    )
    assert len(swaps_df.inputFiles()) == expected_file_count


def test_token_graph_stream_evicts_lines_older_than_one_week(spark, tables_of, out):
    old_line = made_up.make_route_line(1, "old", "a", "b", 100_000)
    tables = tables_of(route_lines=made_up.route_lines([old_line]))
    assert_rows_equal(
        route_lines.keep_token_graph(tables, out).result(),
        [("a", "b", "old", 1, 100_000)],
    )

    for line in (made_up.make_route_line(2, "new", "b", "a", 150_401), old_line):
        made_up.append_parquet_file(
            tables.data_dir, "route_lines", made_up.route_lines([line])
        )
        graph_df = route_lines.keep_token_graph(tables, out).result()
        assert_rows_equal(graph_df, [("a", "b", "new", 1, 150_401)])
    retained_df = StoredTable(
        spark, f"{out}/lines", SHORT_ROUTE_LOG_LAYOUT.schema
    ).read()
    assert_rows_equal(retained_df.select("contract"), [("new",)])


def get_state_row_counts(stream) -> list[int]:
    batches = stream.query.recentProgress
    return [
        sum(state.numRowsTotal for state in batch.stateOperators) for batch in batches
    ]


def test_on_time_swaps_dedup_with_bounded_state_and_no_table_scan_and_late_swaps_are_ingested(
    tables_of, out, partitions_read
):
    def make_swap_log(block: int, tx_offset: int = 0) -> dict:
        return made_up.v3_swap("0xa", block, tx=block + tx_offset)

    def run_and_verify(delay: int):
        stream = swap_logs.land_swaps(
            tables, out, Pace(files_per_batch=1), Watermark(delay)
        )
        stream.query.awaitTermination()
        scanned_partitions = set(partitions_read["swaps"])
        assert_matches_sql(
            stream.result(), load_expected_sql("stream_swap_dedup"), tables.data_dir
        )
        return get_state_row_counts(stream), scanned_partitions

    # Each batch spans 200 blocks and overlaps the previous batch by half.
    batches = [
        [make_swap_log(b) for b in range(n, n + 200, 10)]
        for n in range(1000, 1600, 100)
    ]
    tables = tables_of(raw_logs=batches[0])
    for batch in batches[1:]:
        made_up.append_parquet_file(tables.data_dir, "raw_logs", batch)
    state_sizes, scanned_partitions = run_and_verify(delay=150)
    assert (
        len(state_sizes) >= 6
        and max(state_sizes) == state_sizes[3] < 50
        and not scanned_partitions
    )

    boundary_logs = [
        make_swap_log(block, tx_offset)
        for block in (1540, 1550)
        for tx_offset in (0, 1)
    ]
    late_logs = [
        make_swap_log(1000),
        *[make_swap_log(1005)] * 2,
        make_swap_log(0),
        make_swap_log(10**15),
        *boundary_logs,
    ]
    made_up.append_parquet_file(tables.data_dir, "raw_logs", late_logs)
    run_and_verify(delay=5000)


def test_batch_committed_before_failure_is_written_exactly_once(
    tables_of, out, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError("stopped at the end of a batch")

    tables = tables_of(raw_logs=[made_up.v3_swap("0xa", 1000, tx=1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped at"
    ):
        patch.setattr(StoredTable, "vacuum", raise_interrupted)
        swap_logs.land_swaps(tables, out).result()
    made_up.append_parquet_file(
        tables.data_dir, "raw_logs", [made_up.v3_swap("0xa", 1000, tx=1)]
    )
    assert swap_logs.land_swaps(tables, out).result().count() == 1


def test_closed_windows_are_evicted_from_state_and_late_lines_are_counted(
    tables_of, out, monkeypatch
):
    def append_lines(*blocks: int) -> None:
        lines = [
            made_up.make_route_line(block, "c", "a", "b", block) for block in blocks
        ]
        made_up.append_parquet_file(
            tables.data_dir, "route_lines", made_up.route_lines(lines)
        )

    def run_and_verify():
        stream = route_lines.keep_sliding_activity(
            tables, out, Pace(None, 1), Watermark(600)
        )
        expected_query = load_expected_sql("stream_sliding_activity")
        assert_matches_sql(stream.result(), expected_query, tables.data_dir)
        return stream

    tables = tables_of()
    for block in range(100, 40_000, 10_000):
        append_lines(block, block, block + 1)
    with monkeypatch.context() as patch:
        patch.delattr(route_lines, "_recounted_windows")
        state_sizes = get_state_row_counts(run_and_verify())
    assert max(state_sizes) <= 2 * (24 + 2) and state_sizes[-1] == 24 + 2

    # A late line falls in still-open windows, then an on-time line falls in some of the same ones.
    append_lines(100, 102, 29_000)
    append_lines(30_101, 30_700)
    run_and_verify()
