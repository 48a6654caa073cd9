"""Tests for the pool classification and state snapshot jobs."""

from datetime import UTC, datetime

from poolflow.jobs import pools
from poolflow.sources.pool_files import read_pool_list
from tests import made_up
from tests.comparison import assert_rows_equal, read_csv_output
from tests.made_up import (
    DAI,
    USDC,
    WETH,
    address,
    make_contract_row,
    to_mixed_case,
    make_line_rows,
    make_token_row,
)

RUN_TIME = datetime(2025, 2, 1, 8, 30, tzinfo=UTC)


def test_active_pool_list_is_valid_classifier_input(spark, tables_of, out):
    day_by_pool = {address(1): 0, address(2): 9, to_mixed_case(address(2)): 10}
    logs = [
        made_up.v3_swap(pool, made_up.get_block_number(day), tx=day)
        for pool, day in day_by_pool.items()
    ]
    contracts = [make_contract_row(address(1)), make_contract_row(address(2))]
    headers = made_up.make_block_headers(logs)
    tables = tables_of(raw_logs=logs, block_headers=headers, pool_contracts=contracts)
    path = pools.list_active_pools(tables, out, days=5).report["path"]
    result = pools.classify_listed_pools(tables, read_pool_list(spark, path), out)
    assert_rows_equal(result.rows.select("pool_address"), [(address(2),)])


def test_classification_writes_metadata_and_counts_failures(tables_of, out):
    tables = tables_of(
        pool_list=make_line_rows(
            [address(1), to_mixed_case(address(1)), address(2), address(3), " ", "0x"]
        ),
        pool_contracts=[
            make_contract_row(address(1)),
            make_contract_row(address(2), USDC, to_mixed_case(WETH)),
            make_contract_row(address(3), fee=None),
        ],
        token_contracts=[make_token_row(USDC, ' U,S"D ')],
    )
    report = pools.classify_listed_pools(tables, tables.pool_list, out).report
    assert (report["processed"], report["successful"], report["failed"]) == (4, 2, 2)
    assert report["pool_types"]["eth_paired"] == {"count": 1, "percent": 50.0}
    csv_rows = read_csv_output(report["path"])
    symbols = {(row["token0Symbol"], row["token1Symbol"]) for row in csv_rows}
    assert symbols == {(' U,S"D ', "UNKNOWN")}
    assert len(csv_rows[0]) == 7


def test_snapshots_skip_failed_pools(tables_of, out):
    doubled_sqrt_price = {"sqrt_price_x96": str(2**97)}
    contracts = [
        make_contract_row(
            address(1), USDC, to_mixed_case(WETH), slot0=doubled_sqrt_price
        ),
        make_contract_row(
            address(2), WETH, DAI, protocol="v2", fee=None, liquidity=None, slot0=None
        ),
        make_contract_row(
            address(3), WETH, WETH, slot0={"sqrt_price_x96": "0"}, reserve0=str(10**45)
        ),
        make_contract_row(address(4)),
        make_contract_row(address(5), WETH, USDC, protocol="curve"),
        make_contract_row(address(6), WETH, None),
        make_contract_row(address(7), WETH, USDC, reserve1=None),
        make_contract_row(address(8), WETH, USDC, liquidity=None),
        make_contract_row(address(9), WETH, USDC, slot0=None),
        make_contract_row(address(10), WETH, USDC, fee=None),
    ]
    tables = tables_of(
        pool_list=make_line_rows(
            f"\t{to_mixed_case(row['pool_address'])}\r" for row in contracts * 2
        ),
        pool_contracts=[*contracts, make_contract_row(address(11), WETH, USDC)],
        token_contracts=[
            make_token_row(WETH, "WETH"),
            make_token_row(USDC, "USDC", 6),
            make_token_row(DAI, "DAI", 6) | {"token_name": None},
        ],
    )
    result = pools.snapshot_pool_states(tables, tables.pool_list, out, RUN_TIME)
    v3, v2 = "Uniswap V3", "Uniswap V2"
    expected = [
        (address(1), v3, "USDC", "WETH", "USDC", 2.0, 1.0, 500, 0.05, 4e-12, 4.0),
        (
            address(2),
            v2,
            "WETH",
            "UNKNOWN",
            "UNKNOWN",
            1e-12,
            2.0,
            3000,
            0.003,
            None,
            2e-12,
        ),
        (address(3), v3, "WETH", "WETH", "WETH", 1e27, 2.0, 500, 0.05, None, 2e27),
    ]
    assert_rows_equal(result.rows, [(*row, RUN_TIME) for row in expected])

    csv_rows_by_pool = {
        row["Pool Address"]: row for row in read_csv_output(result.report["path"])
    }
    assert len(csv_rows_by_pool[address(1)]) == 12
    assert float(csv_rows_by_pool[address(1)]["Current Price"]) == 4e-12
    assert csv_rows_by_pool[address(1)]["TVL (ETH)"] == "4.0000"
    assert csv_rows_by_pool[address(1)]["Timestamp"] == "2025-02-01T08:30:00.000Z"
    assert csv_rows_by_pool[address(2)]["Current Price"] == "N/A"
