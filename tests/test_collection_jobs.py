"""Tests for warehouse maintenance jobs: reports, idempotency and failure recovery."""

from datetime import UTC, datetime, timedelta

import pytest

from poolflow.chain import NO_BLOCKS, BlockRange
from poolflow.jobs import collection, pools, swap_table
from poolflow.operators.features import with_analyst_features
from poolflow.operators.running_features import TARGETS
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal, assert_frames_equal, collect_rows
from tests.made_up import (
    USDC,
    WETH,
    address,
    get_block_number,
    make_contract_row,
    day,
    make_metric_row,
    to_mixed_case,
    v3_swap,
)

STORED = address(1)
NEW = address(2)
UNKNOWN = address(3)
RUN_TIME = datetime(2025, 2, 1, tzinfo=UTC)
EXPECTED_METRICS = [
    (STORED, day(-1), 4, 2),
    (STORED, day(0), 2, 3),
    (NEW, day(1), 1, 1),
]


@pytest.fixture
def warehouse(spark, out) -> Warehouse:
    return Warehouse(spark, out)


@pytest.fixture
def tables(tables_of):
    logs_with_headers = [
        *[v3_swap(STORED, get_block_number(0), tx=1, index=4)] * 2,
        v3_swap(
            to_mixed_case(STORED), get_block_number(0), tx=1, index=3, users=(2, 3)
        ),
        v3_swap(NEW, get_block_number(1), tx=2, users=(7, 7)),
        v3_swap(UNKNOWN, get_block_number(1, 5), tx=3),
        v3_swap(STORED, get_block_number(1), tx=4)
        | {"payload": "0xzz"},  # Intentionally malformed
    ]
    return tables_of(
        raw_logs=[*logs_with_headers, v3_swap(STORED, get_block_number(2), tx=5)],
        block_headers=made_up.make_block_headers(logs_with_headers),
        pool_contracts=[
            make_contract_row(NEW, to_mixed_case(WETH), USDC),
            make_contract_row(STORED, fee=1),
        ],
        token_contracts=[made_up.make_token_row(WETH, "WETH")],
        pools=[made_up.make_pool_row(STORED)],
        daily_metrics=[make_metric_row(STORED, -1, 4), make_metric_row(STORED, 0, 100)],
    )


def test_collection_upserts_metrics_and_reports_counts(tables, warehouse):
    result = collection.collect_daily_metrics(tables, warehouse, run_time=RUN_TIME)
    assert result.report == {
        "start_block": get_block_number(0),
        "end_block": get_block_number(1, 5),
        "swaps": 4,
        "malformed_logs": 1,
        "swaps_without_header": 1,
        "active_pools": 3,
        "new_pools": 1,
        "saved_metrics": 2,
        "skipped_metrics": 1,
    }
    assert_rows_equal(
        warehouse.daily_metrics.read().drop("updated_at"), EXPECTED_METRICS
    )
    new_pool = (
        NEW,
        WETH,
        USDC,
        "WETH",
        "UNKNOWN",
        500,
        "eth_paired",
        RUN_TIME,
        RUN_TIME,
    )
    assert_rows_equal(warehouse.pools.read(), [*collect_rows(tables.pools), new_pool])

    assert collection.collect_daily_metrics(tables, warehouse).report["new_pools"] == 0
    assert_rows_equal(
        warehouse.daily_metrics.read().drop("updated_at"), EXPECTED_METRICS
    )


def test_partial_day_block_range_aggregates_full_day(tables_of, warehouse):
    blocks = [
        get_block_number(0, 7199),
        get_block_number(1),
        get_block_number(1, 3000),
        get_block_number(1, 7199),
        get_block_number(2),
    ]
    logs = [v3_swap(STORED, block, tx=block) for block in blocks]
    headers = made_up.make_block_headers(logs)
    tables = tables_of(
        raw_logs=logs, block_headers=headers, pools=[made_up.make_pool_row(STORED)]
    )
    collection.collect_daily_metrics(
        tables, warehouse, BlockRange(blocks[2], blocks[2])
    )
    assert_rows_equal(
        warehouse.daily_metrics.read().select("metric_date", "tx_count"), [(day(1), 3)]
    )


def test_collection_without_swaps_is_noop(tables, warehouse):
    result = collection.collect_daily_metrics(tables, warehouse, NO_BLOCKS)
    assert {row.action for row in result.rows.collect()} == {"kept"}
    assert (warehouse.pools.version, warehouse.daily_metrics.version) == (1, 1)


@pytest.mark.parametrize("table", ["pools", "daily_metrics"])
def test_collection_recovers_from_interrupted_commit(
    tables, warehouse, stop_once_at, table
):
    stop_once_at(f"{table}/versions/0000000002")
    with pytest.raises(InterruptedError):
        collection.collect_daily_metrics(tables, warehouse)
    collection.collect_daily_metrics(tables, warehouse)
    assert_rows_equal(
        warehouse.daily_metrics.read().drop("updated_at"), EXPECTED_METRICS
    )
    assert_rows_equal(
        warehouse.pools.read().select("pool_address"), [(STORED,), (NEW,)]
    )


def test_record_runs_keeps_one_row_per_day(tables, warehouse):
    for _ in range(2):
        collection.record_runs(tables, warehouse)
    runs_df = warehouse.collection_runs.read().select(
        "run_date", "pools_new", "pools_skipped"
    )
    assert_rows_equal(runs_df, [(day(0), 0, 0), (day(1), 1, 1)])


def test_quarantine_retains_raw_logs_until_they_pass_validation(tables, warehouse):
    result = collection.quarantine_logs(tables, warehouse)
    assert result.report == {"reasons": {"bad_payload": 1, "no_header": 1}}
    quarantined_row = (
        warehouse.quarantine.read().filter("reason = 'bad_payload'").first()
    )
    assert (quarantined_row.payload, len(quarantined_row.topics)) == ("0xzz", 3)

    made_up.append_parquet_file(
        tables.data_dir, "block_headers", [made_up.header(get_block_number(2))]
    )
    updated_tables = Tables(tables.spark, tables.data_dir)
    result = collection.quarantine_logs(
        updated_tables, warehouse, BlockRange(get_block_number(2), get_block_number(3))
    )
    assert result.report == {"reasons": {"bad_payload": 1}}


def test_quarantine_rewrites_only_partitions_in_block_range(tables_of, warehouse):
    tables = tables_of(
        raw_logs=[v3_swap(STORED, get_block_number(d), tx=d) for d in (0, 60)]
    )
    collection.quarantine_logs(tables, warehouse)
    before = warehouse.quarantine.folders()
    result = collection.quarantine_logs(
        tables, warehouse, BlockRange(get_block_number(60), get_block_number(61))
    )
    after = warehouse.quarantine.folders()
    assert [after[partition] == before[partition] for partition in sorted(before)] == [
        True,
        False,
    ]
    assert result.report == {"reasons": {"no_header": 2}}


def test_feature_refresh_catches_up_after_skipped_run(tables_of, warehouse):
    swaps = [(STORED, 0), (STORED, 1), (STORED, 1), (NEW, 1), (STORED, 2)]
    logs = [
        v3_swap(pool, get_block_number(offset), tx)
        for tx, (pool, offset) in enumerate(swaps)
    ]
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pool_contracts=[make_contract_row(STORED), make_contract_row(NEW)],
    )
    for offset in range(3):
        block_range = BlockRange(get_block_number(offset), get_block_number(offset))
        collection.collect_daily_metrics(tables, warehouse, block_range)
        if offset != 1:
            collection.refresh_features(tables, warehouse, block_range)
    stored_df = warehouse.pool_features.read().drop(*TARGETS)
    assert_frames_equal(
        with_analyst_features(warehouse.daily_metrics.read()), stored_df
    )
    assert sorted(row.tx_count_cumulative for row in stored_df.collect()) == [
        1,
        1,
        3,
        4,
    ]


def test_out_of_order_refreshes_match_full_rebuild(tables_of, warehouse):
    tx_counts = {offset: offset + 40 for offset in range(-35, 6, 2)}
    logs = [
        v3_swap(STORED, get_block_number(offset), tx)
        for tx, offset in enumerate([0, 3, 3, 9])
    ]
    unchanged_row = make_metric_row(NEW, 0, 8)
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pools=[made_up.make_pool_row(STORED)],
        daily_metrics=[
            unchanged_row,
            *(make_metric_row(STORED, *day_count) for day_count in tx_counts.items()),
        ],
    )
    block_ranges = BlockRange(get_block_number(9), get_block_number(10)), BlockRange(
        get_block_number(0), get_block_number(4)
    )
    reports = [
        collection.refresh_features(tables, warehouse, block_range).report
        for block_range in block_ranges
    ]
    assert [report["refreshed_rows"] for report in reports] == [1, 5]

    merged_rows = [
        make_metric_row(STORED, *day_count)
        for day_count in (tx_counts | {0: 1, 3: 2, 9: 1}).items()
    ]
    rebuilt_df = with_analyst_features(
        tables_of(daily_metrics=[unchanged_row, *merged_rows]).daily_metrics
    )
    assert_frames_equal(rebuilt_df, warehouse.pool_features.read().drop(*TARGETS))


def test_load_swaps_is_idempotent_after_interruption(tables, warehouse, stop_once_at):
    stop_once_at("swaps/versions/0000000002")
    with pytest.raises(InterruptedError):
        swap_table.load_swaps(tables, warehouse)
    assert [
        swap_table.load_swaps(tables, warehouse).report["inserted"] for _ in "12"
    ] == [1, 0]
    first_swap_in_tx = (STORED, address(2), "-5")
    stored_df = warehouse.swaps.read().select("pool_address", "sender", "amount1")
    assert_rows_equal(stored_df, [first_swap_in_tx])


def test_retention_reports_deletions_once(tables_of, warehouse):
    ages = [timedelta(days=30), timedelta(days=30, microseconds=1), timedelta(days=400)]
    swaps = [
        {"swap_id": swap_id, "block_time": RUN_TIME - age}
        for swap_id, age in enumerate(ages)
    ]
    warehouse.swaps.replace(tables_of(stored_swaps=swaps).stored_swaps)
    reports = [
        swap_table.expire_swaps(warehouse, RUN_TIME, days=30).report for _ in range(2)
    ]
    assert reports == [{"deleted": 2}, {"deleted": 0}]
    assert_rows_equal(warehouse.swaps.read().select("swap_id"), [(0,)])


def test_monthly_maintenance_leaves_only_live_rows_on_disk(tables_of, warehouse):
    def get_block_time(offset: int) -> datetime:
        return made_up.header(get_block_number(offset))["block_time"]

    # Transactions 1 and 4 are already stored under other blocks; 4 expires before it is re-ingested.
    logs = [
        v3_swap(STORED, get_block_number(d), tx)
        for tx, d in enumerate([3, 20, 40, 100, 101])
    ]
    stored_swaps = [
        {
            "swap_id": tx,
            "tx_hash": made_up.tx_hash(tx),
            "pool_address": STORED,
            "block_time": block_time,
        }
        for tx, block_time in [(1, get_block_time(-60)), (4, get_block_time(-80))]
    ]
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pools=[made_up.make_pool_row(STORED)],
        stored_swaps=stored_swaps,
    )
    runs_df = swap_table.maintain_swap_table(tables, warehouse).rows
    assert_rows_equal(
        runs_df.filter("bytes_on_disk > 0").drop("bytes_on_disk"),
        [
            ("2025-01", get_block_time(20), 1, 1, 1, 2, get_block_time(-60), 2),
            ("2025-02", get_block_time(40), 1, 0, 1, 2, get_block_time(3), 2),
            ("2025-04", get_block_time(101), 2, 0, 1, 3, get_block_time(40), 3),
        ],
    )
    assert warehouse.swaps.superseded_folders() == []


def test_upsert_pools_preserves_created_at(tables, warehouse):
    second_run_time = RUN_TIME + timedelta(days=1)
    first_result = pools.upsert_pools(tables, warehouse, RUN_TIME)
    second_result = pools.upsert_pools(tables, warehouse, second_run_time)
    assert first_result.report == {"inserted": 1, "updated": 1, "kept": 0}
    assert_frames_equal(second_result.rows, first_result.rows.drop("action"))
    created_at = made_up.make_pool_row(STORED)["created_at"]
    assert_rows_equal(
        warehouse.pools.read().select(
            "pool_address", "fee_tier", "created_at", "updated_at"
        ),
        [
            (STORED, 500, created_at, second_run_time),
            (NEW, 500, RUN_TIME, second_run_time),
        ],
    )
