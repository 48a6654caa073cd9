"""Tests for backfill job outputs and rerun behavior."""

from pathlib import Path

import pytest

from poolflow.jobs import backfill, stablecoin_backfill
from poolflow.sources.swap_files import (
    DAILY_SWAPS_LAYOUT,
    WIDE_SWAPS_LAYOUT,
    daily_file_name,
    list_complete_file_names,
    read_daily_files,
)
from tests import made_up
from tests.comparison import assert_rows_equal, list_outputs, read_csv_output
from tests.made_up import WATCHED_POOLS, get_block_number, day, v3_swap

POOL = WATCHED_POOLS[0]
SWAP_DAY_OFFSETS = [0, 0, 2, 14, 31]


def get_partition_dir(offset: int) -> str:
    return f"file_name={daily_file_name(day(offset))}"


def list_part_files(output_dir: str, offset: int) -> list[str]:
    return list_outputs(Path(output_dir, get_partition_dir(offset)))


@pytest.fixture
def chain() -> dict:
    boundary_values = (-(2**255), 2**255 - 1, 2**160 - 1, 0, -887272)
    logs = [
        v3_swap(POOL, get_block_number(d, 9), tx, words=boundary_values)
        for tx, d in enumerate(SWAP_DAY_OFFSETS)
    ]
    return {
        "raw_logs": [*logs, v3_swap(POOL, get_block_number(31), tx=99, words=[1])],
        "block_headers": [
            made_up.header(get_block_number(offset)) for offset in range(33)
        ],
        "pool_contracts": [made_up.make_contract_row(POOL)],
    }


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (backfill.backfill_swaps, "pool_logs_20d_2025-02-10.csv"),
        (
            backfill.backfill_swaps_with_sampled_times,
            "pool_logs_20d_sampled_2025-02-10.csv",
        ),
    ],
)
def test_wide_backfills_preserve_precision_and_are_idempotent(
    spark, tables_of, chain, out, job, name
):
    tables = tables_of(**chain)
    for _ in range(2):
        report = job(tables, out, days=20, run_date=day(40)).report
    assert (report["total_swaps"], report["distinct_pools"], list_outputs(out)) == (
        2,
        1,
        [name],
    )
    rows = read_csv_output(report["path"])
    expected = (11, str(-(2**255)), str(2**160 - 1), "-887272")
    assert [
        (len(row), row["amount0"], row["sqrtPriceX96"], row["tick"]) for row in rows
    ] == [expected] * 2
    loaded_df = WIDE_SWAPS_LAYOUT.read(spark, [report["path"]]).select(
        "block_number", "amount1"
    )
    assert_rows_equal(
        loaded_df,
        [(get_block_number(offset, 9), str(2**255 - 1)) for offset in (14, 31)],
    )


def test_month_rerun_overwrites_only_its_own_partitions(spark, tables_of, chain, out):
    tables = tables_of(**chain)
    for month in ("2025-01", "2025-02"):
        stablecoin_backfill.backfill_month(tables, out, month)
    january_files = list_part_files(out, 0)
    february_files = list_part_files(out, 31)
    assert (
        stablecoin_backfill.backfill_month(tables, out, "2025-01").report["total_swaps"]
        == 4
    )

    assert list_outputs(out) == [get_partition_dir(offset) for offset in (0, 2, 14, 31)]
    assert (
        list_part_files(out, 0) != january_files
        and list_part_files(out, 31) == february_files
    )
    loaded_df = read_daily_files(spark, out).rows.select("file_date", "swap_date")
    assert_rows_equal(
        loaded_df, [(day(offset), day(offset)) for offset in SWAP_DAY_OFFSETS]
    )

    coverage = stablecoin_backfill.report_folder_coverage(
        spark, out, day(0), day(30)
    ).report
    assert coverage["total_swaps"] == 5
    assert (coverage["days_covered"], coverage["days_missing"]) == (4, 28)
    assert coverage["first_missing_days"] == [
        str(day(offset)) for offset in (1, *range(3, 12))
    ]


def test_month_rerun_clears_stale_partition_when_swap_date_changes(
    spark, tables_of, out
):
    logs = [
        v3_swap(POOL, get_block_number(5, 7199), tx=1),
        v3_swap(POOL, get_block_number(33, 9), tx=2),
    ]
    tables = tables_of(
        raw_logs=logs, block_headers=[made_up.header(get_block_number(40))]
    )
    for month in ("2025-01", "2025-02"):
        stablecoin_backfill.backfill_month(tables, out, month)
    february_files = list_part_files(out, 33)

    delayed_header = made_up.header(get_block_number(41), delay_seconds=24)
    for swap_logs, expected_offsets in ((logs, (6, 33)), ([], (33,))):
        updated_tables = tables_of(raw_logs=swap_logs, block_headers=[delayed_header])
        stablecoin_backfill.backfill_month(updated_tables, out, "2025-01")
        loaded_df = read_daily_files(spark, out).rows.select("swap_date")
        assert_rows_equal(loaded_df, [(day(offset),) for offset in expected_offsets])
        file_names = [daily_file_name(day(offset)) for offset in expected_offsets]
        assert read_daily_files(spark, out)[1:] == (file_names, [])
        assert list_complete_file_names(spark, out) == set(file_names)
    assert list_part_files(out, 33) == february_files

    stablecoin_backfill.backfill_month(tables, out, "2025-01")
    assert list_complete_file_names(spark, out) == {
        daily_file_name(day(offset)) for offset in (5, 33)
    }


def test_header_only_file_counts_as_covered(spark, tmp_path):
    (tmp_path / daily_file_name(day(0))).write_text(DAILY_SWAPS_LAYOUT.header)
    result = stablecoin_backfill.report_folder_coverage(
        spark, str(tmp_path), day(0), day(1)
    )
    assert_rows_equal(
        result.rows, [(day(0), "covered", 0, 0), (day(1), "missing", 0, 0)]
    )


def test_coverage_report_notes_when_no_files_exist(spark, out):
    report = stablecoin_backfill.report_folder_coverage(
        spark, out, day(0), day(1)
    ).report
    assert report["note"] == "there are no daily swap files"


def test_resume_rewrites_partial_days_and_skips_complete_days(tables_of, chain, out):
    tables = tables_of(**chain, pools=[made_up.make_pool_row(POOL)])
    Path(out, get_partition_dir(0)).mkdir(parents=True)
    Path(out, get_partition_dir(0), "part-0.csv").write_text("cut off for the test")
    Path(out, daily_file_name(day(2))).write_text("collected earlier")

    first_report = stablecoin_backfill.resume_backfill(
        tables, out, day(0), day(20)
    ).report
    assert first_report["swaps_per_day"] == {"2025-01-01": 2, "2025-01-15": 1}
    assert "part-0.csv" not in (part_files := list_part_files(out, 0))
    second_report = stablecoin_backfill.resume_backfill(
        tables, out, day(0), day(20)
    ).report
    assert (second_report["total_swaps"], list_part_files(out, 0)) == (0, part_files)
    assert Path(out, daily_file_name(day(2))).read_text() == "collected earlier"


def test_resume_exits_early_without_stablecoin_pools(tables_of, chain, out):
    result = stablecoin_backfill.resume_backfill(
        tables_of(**chain), out, day(0), day(20)
    )
    assert "no stablecoin pool" in result.stopped
    assert list_outputs(out) == []


def test_sampled_backfill_does_not_require_stored_pools(tables_of, chain, out):
    report = stablecoin_backfill.backfill_sampled_days(
        tables_of(**chain), out, 2025, 1, 2
    ).report
    assert report["swaps_per_day"] == {
        "2025-01-01": 2,
        "2025-01-15": 1,
        "2025-02-01": 1,
    }
    assert len(read_csv_output(report["combined_path"])) == report["total_swaps"] == 4


def test_pool_discovery_lookback_is_one_million_blocks(tables_of, chain, out):
    for pool_id, lookback in ((1, 1_000_000), (2, 1_000_001)):
        pool = made_up.address(pool_id)
        block = get_block_number(0, -lookback)
        fields = [made_up.USDC, made_up.DAI, 100, 1, pool]
        creation_log = made_up.log(
            "pool_created", made_up.FACTORY, block, 50, pool_id, words=fields
        )
        chain["raw_logs"] += [
            creation_log,
            v3_swap(pool, get_block_number(1), 60, pool_id),
        ]
    result = stablecoin_backfill.backfill_discovered_pools(
        tables_of(**chain), out, day(0), day(1)
    )
    assert (result.report["pools"], result.report["total_swaps"]) == (
        len(WATCHED_POOLS) + 1,
        3,
    )


def test_fetch_watched_pools_writes_log_indexes_and_pool_names(tables_of, chain, out):
    tables = tables_of(
        **chain, token_contracts=[made_up.make_token_row(made_up.USDC, "USDC", None)]
    )
    report = stablecoin_backfill.fetch_watched_pools(
        tables, out, [day(0), day(5)]
    ).report
    assert report["busiest_pools"] == {"USDC/UNKNOWN": 2}
    assert read_csv_output(Path(out, get_partition_dir(0)))[0]["logIndex"] == "0"
    assert not Path(out, get_partition_dir(5)).exists()
    assert len(read_csv_output(report["combined_path"])) == 2
    (pool_info,) = read_csv_output(report["pool_info_path"])
    assert (len(pool_info), pool_info["poolName"]) == (7, "USDC/UNKNOWN")
