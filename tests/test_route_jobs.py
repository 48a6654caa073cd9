"""Tests for the jobs that write and refresh route logs and token graphs."""

from collections import Counter
from contextlib import suppress
from itertools import product
from pathlib import Path

import pytest

from poolflow.chain import NO_BLOCKS
from poolflow.jobs import rolling_graphs, routes
from poolflow.jobs.rolling_graphs import RouteState, refresh_token_graphs, update_routes
from poolflow.operators.route_log import TIME_FRAME_BLOCKS
from poolflow.sources.publishing import publish, resolve_published_path
from poolflow.sources.route_files import (
    ROUTE_LOG_LAYOUT,
    SHORT_ROUTE_LOG_LAYOUT,
    read_route_lines,
)
from poolflow.sources.storage import Storage
from tests import made_up
from tests.comparison import (
    assert_rows_equal,
    assert_frames_equal,
    list_outputs,
    read_csv_output,
)
from tests.made_up import (
    AGGREGATORS,
    USDC,
    USDT,
    address,
    day,
    make_route_line,
    route_lines,
)

NOW = 1_000_000


def read_output_lines(path: str) -> list[str]:
    return [
        line
        for part in Path(path).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_extracted_log_is_valid_token_graph_input(spark, tables_of, out):
    pool = address(1)
    logs = [made_up.v3_swap(pool, 5, tx) for tx in (1, 2)]
    tables = tables_of(
        raw_logs=[*logs, made_up.log(None, AGGREGATORS[0], 5, tx=1, index=1)],
        pool_contracts=[made_up.make_contract_row(pool)],
    )
    assert routes.extract_routed_swaps(tables, out, NO_BLOCKS).stopped
    assert list_outputs(out) == []

    path = routes.extract_routed_swaps(tables, out).report["path"]
    expected_line = f"{made_up.tx_hash(1)},{pool},{USDT},{USDC},5,Uniswap V3,,,"
    assert read_output_lines(path) == [ROUTE_LOG_LAYOUT.header, expected_line]
    graph_result = routes.build_token_graph(
        read_route_lines(spark, path), out, min_txns=1
    )
    expected_edge = {"node1": USDC, "node2": USDT, "contract": pool, "label": "UNKNOWN"}
    assert read_csv_output(graph_result.report["path"]) == [expected_edge]

    assert routes.extract_routed_swaps(tables, out, NO_BLOCKS).stopped
    assert read_output_lines(path) == [ROUTE_LOG_LAYOUT.header]


@pytest.mark.parametrize(
    ("short", "layout"), [(True, SHORT_ROUTE_LOG_LAYOUT), (False, ROUTE_LOG_LAYOUT)]
)
def test_slide_rolling_log_writes_header_matching_line_layout(
    tables_of, out, short, layout
):
    window_start = NOW - 302_400
    retained_line, stale_line = (
        make_route_line(1, "c", "a", "b", window_start - blocks_back, short=True)
        for blocks_back in (0, 301)
    )
    evicted_line = make_route_line(2, "c", "a", "b", window_start - 300)
    replaced_line = make_route_line(3, "c", "a", "b", NOW)
    new_line = make_route_line(3, "c", "a", "x", NOW, short)
    tables = tables_of(
        route_lines=route_lines(
            [f" {retained_line}\r", stale_line, evicted_line, replaced_line], [new_line]
        )
    )
    report = routes.slide_rolling_log(tables.route_lines, out).report
    assert (report["removed"], report["kept"], report["stale"], report["new"]) == (
        2,
        2,
        1,
        1,
    )
    assert set(read_output_lines(report["path"])) == {
        layout.header,
        retained_line,
        stale_line,
        new_line,
    }


def test_archive_writes_one_snapshot_per_day(tables_of, out):
    lines = [
        make_route_line(days_back, "c", "b", "a", NOW - 7200 * days_back)
        for days_back in (0, 1, 3)
    ]
    result = routes.archive_daily_graphs(
        tables_of(route_lines=route_lines(lines)).route_lines, out
    )
    assert list_outputs(result.report["path"]) == [
        "days_back=0",
        "days_back=1",
        "days_back=3",
    ]
    assert_rows_equal(
        result.rows.select("days_back", "is_new"), [(0, False), (1, True), (3, True)]
    )


def test_hourly_refresh_updates_stored_logs_incrementally(
    spark, tables_of, out, stop_once_at
):
    def refresh(rolling_lines, new_lines, publish_dir=None):
        lines_df = tables_of(
            route_lines=route_lines(rolling_lines, new_lines)
        ).route_lines
        return refresh_token_graphs(
            lines_df, RouteState(spark, f"{out}/state"), publish_dir, day(0)
        )

    rolling_lines = [
        make_route_line(1, "old", "a", "b", NOW - 7200),
        make_route_line(2, "gone", "a", "b", NOW),
    ]
    new_lines = [make_route_line(2, "now", "a", "b", NOW)]
    stop_once_at("frame_graphs")
    with pytest.raises(InterruptedError):
        refresh(rolling_lines, new_lines)
    first_result = refresh(rolling_lines, new_lines)
    assert first_result.report["lines"] == dict.fromkeys(
        ["1D", "3D", "1W", "3W", "1M"], 2
    )
    assert list_outputs(out) == ["state"]
    assert_frames_equal(refresh(rolling_lines, new_lines).rows, first_result.rows)

    publish_path = Path(out, "published")
    refresh([], [make_route_line(3, "next", "a", "b", NOW + 300)], str(publish_path))
    assert len(list_outputs(publish_path / "rolling")) == 10
    for name, column, expected_contracts in [
        ("rolling/token_graph3D.csv", "contract", ["next", "now", "old"]),
        ("rolling/token_graph1D.csv", "contract", ["next", "now"]),
        ("graphs/2025-01-01-token_graph.csv", "contract", ["next", "now"]),
        ("logs/2025-01-01-route_log.csv", "Contract Address", ["next", "now"]),
    ]:
        assert (
            sorted(row[column] for row in read_csv_output(publish_path / name))
            == expected_contracts
        )
    for read_fn in (rolling_graphs.published_log, rolling_graphs.published_graph):
        assert_rows_equal(
            read_fn(spark, str(publish_path), "1D").select("contract"),
            [("next",), ("now",)],
        )


def test_refresh_rewrites_only_changed_partitions(spark, tables_of, out):
    state = RouteState(spark, out)
    rolling_lines = [
        make_route_line(days_back, "c", "a", "b", NOW - 7200 * days_back)
        for days_back in (0, 5, 20, 42)
    ]
    refresh_token_graphs(
        tables_of(route_lines=route_lines(rolling_lines)).route_lines, state, None
    )
    folders_before = state.log.folders()
    new_rows = route_lines(fresh=[make_route_line(5, "c", "a", "b", NOW + 300)])
    refresh_token_graphs(tables_of(route_lines=new_rows).route_lines, state, None)

    folders_after = state.log.folders()
    reused_partitions = [
        name
        for name, (folder,) in folders_before.items()
        if folder in folders_after.get(name, [])
    ]
    assert sorted(map(int, reused_partitions)) == [NOW // 7200 - 20, NOW // 7200]
    assert state.log.usage()[0] == state.log.read().count() == 3


def test_incremental_updates_match_full_rebuild(spark, tables_of, out, stop_once_at):
    pool = address(1)
    blocks = [NOW - 302_400, NOW - 7000, NOW, NOW + 301, NOW + 900, NOW + 901]
    logs = [made_up.v3_swap(pool, block, tx=block) for block in blocks]
    logs += [
        made_up.log(None, AGGREGATORS[0], block, tx=block, index=1) for block in blocks
    ]
    tables = tables_of(raw_logs=logs, pool_contracts=[made_up.make_contract_row(pool)])
    state = RouteState(spark, f"{out}/state")
    assert update_routes(tables, state, NOW, None).report["lines"]["1M"] == 3

    no_swaps_report = update_routes(
        tables, state, NOW + 300, f"{out}/published", day(0)
    ).report
    assert (
        no_swaps_report["first_block"],
        no_swaps_report["lines"]["1D"],
        no_swaps_report["lines"]["1M"],
    ) == (NOW + 1, 1, 2)
    expected_line = f"{made_up.tx_hash(NOW)},{pool},{USDT},{USDC},{NOW},Uniswap V3,,,"
    snapshot_path = f"{out}/published/logs/2025-01-01-route_log.csv"
    assert read_output_lines(snapshot_path) == [ROUTE_LOG_LAYOUT.header, expected_line]

    stop_once_at("progress")
    with pytest.raises(InterruptedError):
        update_routes(tables, state, NOW + 900, None)
    rebuild_result = update_routes(
        tables, RouteState(spark, f"{out}/new"), NOW + 900, None
    )
    for _ in range(2):
        assert_frames_equal(
            update_routes(tables, state, NOW + 900, None).rows, rebuild_result.rows
        )
    assert update_routes(tables, state, NOW + 600, None).stopped
    assert state.log.usage()[0] == rebuild_result.report["lines"]["1M"] == 4


def test_refresh_reads_only_changed_and_boundary_partitions_and_matches_full_recount(
    spark, tables_of, out, partitions_read, stop_once_at
):
    def refresh(rolling_txs: dict, new_txs: dict):
        line_batches = (
            [
                make_route_line(tx, pool, "a", "b", block)
                for tx, (pool, block) in txs.items()
            ]
            for txs in (rolling_txs, new_txs)
        )
        lines_df = tables_of(route_lines=route_lines(*line_batches)).route_lines
        return refresh_token_graphs(lines_df, RouteState(spark, out), None)

    stored_txs = {tx: (f"pool{tx % 3}", NOW - 1000 * tx) for tx in range(303)}
    # Transaction 100 is re-fetched with a different pool and a block two weeks later.
    new_txs = {100: ("pool0", NOW + 500), 900: ("pool2", NOW + 800)}
    refresh(stored_txs, {})
    partitions_read.clear()
    stop_once_at("daily_pairs")
    with pytest.raises(InterruptedError):
        refresh({}, new_txs)
    assert refresh({}, new_txs).report["recounted_days"] == 4

    required_blocks = [
        NOW,
        NOW + 800,
        stored_txs[100][1],
        *(NOW + 800 - span for span in TIME_FRAME_BLOCKS.values()),
    ]
    assert partitions_read["route_log"] <= {
        str(b // 7200) for b in [*required_blocks, stored_txs[302][1]]
    }
    expected = Counter(
        (time_frame, pool)
        for (time_frame, span), (pool, block) in product(
            TIME_FRAME_BLOCKS.items(), (stored_txs | new_txs).values()
        )
        if block >= NOW + 800 - span
    )
    graphs_df = (
        RouteState(spark, out).graphs.read().select("frame", "contract", "swap_count")
    )
    assert_rows_equal(graphs_df, [(*edge, count) for edge, count in expected.items()])


@pytest.mark.parametrize("stops", list(product([0, 1, None], repeat=3)))
def test_readers_see_complete_output_after_interrupted_publish(spark, tmp_path, stops):
    storage, completed_hours = Storage(spark), []
    for hour, failing_write_index in enumerate([None, *stops]):
        success_flags = [write_index != failing_write_index for write_index in range(2)]

        def write(
            folder: str, name: str, hour=hour, success_flags=success_flags
        ) -> str:
            output_dir = Path(folder, name)
            output_dir.mkdir(parents=True, exist_ok=True)
            (output_dir / "_SUCCESS").unlink(missing_ok=True)
            (output_dir / "part-0").write_text("cut")
            if not success_flags.pop(0):
                raise InterruptedError
            (output_dir / "part-0").write_text(str(hour))
            (output_dir / "_SUCCESS").touch()
            completed_hours.append(str(hour))
            return str(output_dir)

        with suppress(InterruptedError):
            publish(storage, write, str(tmp_path), "rolling/log.csv")
        assert (
            read_output_lines(
                resolve_published_path(storage, str(tmp_path), "rolling/log.csv")
            )
            == completed_hours[-1:]
        )
