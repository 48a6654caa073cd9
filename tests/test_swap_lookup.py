"""Tests for the indexed swap table: lookup results, file pruning and index-based loads."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, conv, lit, right, sort_array

from poolflow.chain import BlockRange
from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.jobs import swap_table
from poolflow.jobs.swap_lookup import look_up_swaps
from poolflow.operators import joins
from poolflow.sources.indexed_table import IndexedTable, IndexSpec
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables, create_local_df
from poolflow.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import address, get_block_number, to_mixed_case, tx_hash, v3_swap

POOLS = [address(number) for number in range(4)]
STORED_SWAPS = [
    {"swap_id": n, "tx_hash": tx_hash(n), "pool_address": POOLS[n % 4]}
    | made_up.header(get_block_number(n))
    for n in range(90)
]


def create_lookup_keys_df(spark, *keys: tuple[int, str]):
    rows = [(tx_hash(tx), pool) for tx, pool in keys]
    return create_local_df(spark, rows, "tx_hash string, pool_address string")


def collect_ids_by_lookup(result) -> dict[str, list[int]]:
    ids = sort_array(collect_list(conv(right("tx_hash", lit(8)), 16, 10).cast("int")))
    return dict(result.rows.groupBy("lookup").agg(ids).collect())


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> IndexedTable:
    """Write the swap table and reopen it in a new session."""
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("swaps"), stored_swaps=STORED_SWAPS
    )
    Warehouse(spark, f"{data_dir}/w").swaps.replace(
        Tables(spark, data_dir).stored_swaps
    )
    return Warehouse(spark.newSession(), f"{data_dir}/w").swaps


def test_each_lookup_returns_matching_swaps_and_prunes_files(table):
    keys_df = create_lookup_keys_df(
        table.spark, *[(5, to_mixed_case(POOLS[1]))] * 2, (6, POOLS[1]), (999, POOLS[0])
    )
    time_range = STORED_SWAPS[40]["block_time"], STORED_SWAPS[42]["block_time"]
    block_range = BlockRange(get_block_number(70), get_block_number(71))
    result = look_up_swaps(
        table, keys_df, [to_mixed_case(POOLS[2]), "0xnone"], block_range, time_range
    )

    expected = {
        "key": [5],
        "pool": list(range(2, 90, 4)),
        "block": [70, 71],
        "time": [40, 41],
    }
    assert collect_ids_by_lookup(result) == expected
    assert_frames_equal(
        result.rows.filter("lookup = 'key'"), table.read().filter("swap_id = 5")
    )
    assert result.report["key"]["files_read"] == 1
    for lookup, scan_stats in result.report.items():
        assert (
            len(expected[lookup]) <= scan_stats["rows_read"] <= 46
            and scan_stats["rows"] == 90
        )
        assert scan_stats["files_read"] < scan_stats["files"]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_bulk_key_lookup_joins_with_index(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    january_keys = [(tx, pool) for tx in range(31) for pool in POOLS] * 2
    lookup = table.find("key", create_lookup_keys_df(table.spark, *january_keys))
    assert_frames_equal(lookup.rows, table.read().filter("swap_id < 31"))
    assert all("part=2025-01-01" in file for file in lookup.rows.inputFiles())


def test_load_opens_only_files_with_matching_keys_and_keeps_lookups_consistent(
    spark, tables_of, out, stop_once_at
):
    # Transaction 1 is already stored in January and reappears in an April block.
    logs = [v3_swap(POOLS[1], get_block_number(100), tx) for tx in (1, 500)]
    tables = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pools=[made_up.make_pool_row(POOLS[1])],
        stored_swaps=STORED_SWAPS[:3] + STORED_SWAPS[60:63],
    )
    block_time = made_up.header(get_block_number(100))["block_time"]
    lookup_args = (
        *(create_lookup_keys_df(spark, (1, POOLS[1]), (500, POOLS[1])), [POOLS[1]]),
        *(
            BlockRange(get_block_number(62), get_block_number(100)),
            (block_time, block_time + timedelta(seconds=1)),
        ),
    )

    stop_once_at("swaps/versions/0000000002")
    with pytest.raises(InterruptedError):
        swap_table.load_swaps(tables, Warehouse(spark, out))
    expected_before = {"key": [1], "pool": [1, 61], "block": [62]}
    assert (
        collect_ids_by_lookup(look_up_swaps(Warehouse(spark, out).swaps, *lookup_args))
        == expected_before
    )

    warehouse = Warehouse(spark, out)
    assert swap_table.load_swaps(tables, warehouse).report == {
        "inserted": 1,
        "files_opened": 1,
    }
    expected_after = {
        "key": [1, 500],
        "pool": [1, 61, 500],
        "block": [62, 500],
        "time": [500],
    }
    assert (
        collect_ids_by_lookup(look_up_swaps(warehouse.swaps, *lookup_args))
        == expected_after
    )
    swap_ids = [row.swap_id for row in warehouse.swaps.read().collect()]
    assert len(set(swap_ids)) == 7 and warehouse.swaps.notes == {
        "last_id": max(swap_ids)
    }


def test_unindexed_folders_are_scanned_until_compacted(spark, out):
    schema = "block int, name string"
    partition_expr = "block div 10"
    df = create_local_df(spark, [(1, "a"), (11, "b"), (None, "a")], schema)
    StoredTable(spark, out, schema, partition_expr).replace(df)
    table = IndexedTable(
        spark, out, schema, partition_expr, IndexSpec({"name": ["name"]}, ["block"])
    )
    for num_files, num_unindexed in [(0, 3), (2, 0)]:
        lookup = table.find("name", df.filter("block = 1"))
        assert_rows_equal(lookup.rows, [(1, "a"), (None, "a")])
        assert (len(lookup.files), len(lookup.unindexed)) == (num_files, num_unindexed)
        table.compact()

    table.delete_below("block", 10)
    table.vacuum()
    assert_rows_equal(table.find_between("block", 0, 11).rows, [(11, "b")])
    assert not list(Path(out).glob("data/*/_index/part=0"))


def test_delete_below_prunes_folders_using_index(
    spark, tables_of, out, partitions_read
):
    Warehouse(spark, out).swaps.replace(
        tables_of(stored_swaps=STORED_SWAPS).stored_swaps
    )
    partitions_read.clear()
    table = Warehouse(spark, out).swaps
    assert table.delete_below("block_time", STORED_SWAPS[10]["block_time"]) == 10
    assert partitions_read["swaps"] == {"2025-01-01"}
    assert_rows_equal(table.read().select("swap_id"), [(n,) for n in range(10, 90)])


def test_lookup_requires_loaded_table_and_at_least_one_filter(spark, table, out):
    with pytest.raises(NotFoundError, match="load them first"):
        look_up_swaps(Warehouse(spark, out).swaps, pools=POOLS)
    with pytest.raises(InvalidInputError, match="give swap keys"):
        look_up_swaps(table)
