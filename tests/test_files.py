"""Tests for CSV and text file readers and writers. All file contents are synthetic."""

from pathlib import Path

import pytest

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.operators import features, metrics, pools, route_log
from poolflow.sources import datasets, pool_files, route_files, swap_files
from poolflow.sources.tables import Tables, create_local_df
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import day

SHORT_HEADER = "blockNumber,transactionHash,poolAddress,date"


def test_read_daily_files_loads_both_layouts_and_skips_invalid_files(spark, tmp_path):
    contents_by_date = {
        "2025-01-01": f"{SHORT_HEADER}\n1,h,p,2025-01-01\n1,h,p,2025-01-01\n,,,\n2,cut",
        "2025-01-02": f"\ufeff{SHORT_HEADER},logIndex\r\n3,h,p,2025-01-01,7\r\n",
        "2025-02-30": f"{SHORT_HEADER}\n4,h,p,\n",
        "2025-01-04": "other,header\n5,h\n",
        "2025-01-05": "",
        "2024-12-31": f"{SHORT_HEADER}\n6,h,p,2024-12-31\n",
    }
    for file_date, content in contents_by_date.items():
        (tmp_path / swap_files.daily_file_name(file_date)).write_bytes(content.encode())
    (tmp_path / swap_files.daily_file_name("2025-01-06")).write_bytes(
        bytes(range(255, -1, -1))
    )

    loaded = swap_files.read_daily_files(spark, str(tmp_path), "2025-*")
    assert loaded.skipped == [
        swap_files.daily_file_name(day(offset)) for offset in (3, 4, 5)
    ]
    assert_rows_equal(
        loaded.rows.drop("file_name"),
        [
            *[(day(0), 1, "h", "p", day(0), None)] * 2,
            (day(0), None, None, None, None, None),
            (day(0), 2, "cut", None, None, None),
            (day(1), 3, "h", "p", day(0), 7),
            (None, 4, "h", "p", None, None),
        ],
    )
    empty_df = swap_files.read_daily_files(spark, str(tmp_path), "2030-*").rows
    assert empty_df.isEmpty() and empty_df.dtypes == loaded.rows.dtypes


def test_daily_partition_supersedes_plain_csv_for_same_day(spark, tmp_path):
    file_name = swap_files.daily_file_name(day(0))
    (tmp_path / file_name).write_text(f"{SHORT_HEADER}\n1,old,p,2025-01-01\n")
    schema = f"file_name string, {swap_files.DAILY_SWAPS_LAYOUT.schema}"
    swaps_df = create_local_df(spark, [(file_name, 1, "new", "p", day(0))], schema)
    swap_files.write_daily_files(
        swaps_df, str(tmp_path), swap_files.DAILY_SWAPS_LAYOUT, [file_name]
    )
    assert_frames_equal(
        swap_files.read_daily_files(spark, str(tmp_path)).rows, swaps_df
    )


def test_pool_metadata_round_trips_in_both_layouts(spark, out):
    symbols = [" A,B ", 'Q"T', "back\\slash", "two\nlines", "月🦦", "#1", "\\N", None]
    rows = [
        (f"p{n}", "t0", None, symbol, "B", 5, symbol)
        for n, symbol in enumerate(symbols)
    ]
    paths = [
        layout.write(create_local_df(spark, rows, layout.schema), out, name)
        for name, layout in (
            ("one", pool_files.POOL_METADATA_LAYOUT),
            ("two", pool_files.POOL_INFO_LAYOUT),
        )
    ]
    assert_rows_equal(
        pool_files.read_pool_metadata(spark, [*paths, f"{out}/absent"]),
        [("metadata", *row, None) for row in rows]
        + [("info", *r[:6], None, r[6]) for r in rows],
    )


def test_read_pool_metadata_rejects_unrecognized_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(InvalidInputError, match="other.csv"):
        pool_files.read_pool_metadata(spark, [str(tmp_path / "other.csv")])


def test_read_pool_info_deduplicates_pools(spark, tmp_path):
    (tmp_path / "info.csv").write_text(
        pool_files.POOL_INFO_LAYOUT.header + "\np,a,b,A,B,5,A/B" * 2
    )
    info_df = pool_files.read_pool_info(spark, str(tmp_path / "info.csv"))
    assert_rows_equal(info_df, [("p", "a", "b", "A", "B", 5, "A/B")])


def test_pool_list_addresses_are_trimmed_and_lowercased(spark, tmp_path):
    (tmp_path / "pools.txt").write_bytes(b"0xAB\r\n\n \t\r\n\t0xcd \n0xab")
    lines_df = pool_files.read_pool_list(spark, str(tmp_path / "pools.txt"))
    assert_rows_equal(
        pools.parse_requested_addresses(lines_df),
        [(0, "0xab"), (3, "0xcd"), (4, "0xab")],
    )


def test_route_log_round_trips_with_header_in_every_part_file(spark, odd_dir, out):
    parsed_df = route_log.parse_valid_lines(Tables(spark, odd_dir).route_lines)
    path = route_files.write_route_log(
        parsed_df.repartition(3), out, "log.csv", names_protocol=True
    )
    headers = [
        part_file.read_text().partition("\n")[0]
        for part_file in Path(path).glob("part-*")
    ]
    assert headers == [route_files.ROUTE_LOG_LAYOUT.header] * 3
    reloaded_df = route_log.parse_valid_lines(route_files.read_route_lines(spark, path))
    assert_frames_equal(reloaded_df, parsed_df.drop("line_id", "folder"))


def test_dataset_round_trip_preserves_nulls_empty_strings_and_infinities(
    spark, odd_dir, out
):
    tables = Tables(spark, odd_dir)
    features_df = features.stablecoin_features(
        metrics.build_gap_free_days(tables.swap_files), tables.pool_info
    )
    path = datasets.write_dataset(features_df, "swap_date", out, "dataset.csv")
    assert_frames_equal(datasets.read_dataset(spark, path, "swap_date"), features_df)


def test_falls_back_to_dated_snapshot_when_latest_is_incomplete(spark, tmp_path):
    for snapshot in ("2025-01-01", "2025-01-02"):
        (tmp_path / f"pool_dataset_{snapshot}.csv").write_text(
            f"{datasets.DATASET_LAYOUT.header}\np,{snapshot}"
        )
    for snapshot in ("2025-01-03", "latest"):
        (tmp_path / f"pool_dataset_{snapshot}.csv").mkdir()
    latest_df = datasets.read_latest_dataset(spark, str(tmp_path))
    assert_rows_equal(latest_df.select("metric_date"), [(day(1),)])


def test_read_dataset_rejects_missing_incomplete_and_unlabelled_datasets(
    spark, tmp_path
):
    (tmp_path / "unfinished").mkdir()
    (tmp_path / "unfinished" / "part-0.csv").write_text(datasets.DATASET_LAYOUT.header)
    (tmp_path / "unlabelled").write_text(
        ",".join(datasets.DATASET_LAYOUT.headings[:-1])
    )
    for name in ("missing", "unfinished"):
        with pytest.raises(NotFoundError, match="no finished dataset"):
            datasets.read_dataset(spark, str(tmp_path / name), "date")
    with pytest.raises(InvalidInputError, match="volatility_level"):
        datasets.read_dataset(spark, str(tmp_path / "unlabelled"), "date")
