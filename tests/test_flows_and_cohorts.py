"""Tests for token flows and user cohort retention against hand-computed results."""

from poolflow.plans.swap_logs import daily_token_flows, pool_user_retention
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import (
    DAI,
    USDC,
    USDT,
    address,
    get_block_number,
    day,
    to_mixed_case,
    v3_swap,
)

PAIR = address(1)
CURVE = address(2)
UNKNOWN = address(3)
MAX_UINT256 = 2**256 - 1


def test_token_flows_preserve_precision_for_all_protocols(spark, tables_of):
    def make_swap(event: str, pool: str, *words: int) -> tuple:
        return event, pool, [1] if event == "curve_swap" else [1, 2], words

    swaps = [
        make_swap("v3_swap", PAIR, -(2**255), 0, 1, 1, 0),
        make_swap("v2_swap", to_mixed_case(PAIR), 2**200, 7, 1, 7),
        *[make_swap("v2_swap", PAIR, 0, MAX_UINT256, 0, 0)] * 300,
        make_swap("curve_swap", CURVE, 1, 5, 0, 6),
        make_swap("curve_swap", CURVE, 2, 5, -1, 6),
        make_swap("curve_swap", CURVE, 3, 5, 0, 0),
        make_swap("curve_swap", CURVE, 40, 50, 60),
        make_swap("v3_swap", UNKNOWN, 1, -1, 1, 1, 0),
    ]
    logs = [
        made_up.log(event, pool, get_block_number(0), tx, 0, topics, words)
        for tx, (event, pool, topics, words) in enumerate(swaps)
    ]
    tables = tables_of(
        raw_logs=[*logs, logs[1], v3_swap(PAIR, get_block_number(1), tx=999)],
        block_headers=[made_up.header(get_block_number(0))],
        pool_contracts=[
            made_up.make_contract_row(PAIR, to_mixed_case(USDC), USDT),
            made_up.make_contract_row(CURVE, None, None, coins=[DAI, USDC, None, USDT]),
        ],
        token_contracts=[
            made_up.make_token_row(DAI, "DAI", 1),
            made_up.make_token_row(USDT, "USDT", None),
        ],
    )
    usdc_sold = 2**200 - 1 + 5
    usdc_bought = 2**255 + 50
    assert_rows_equal(
        daily_token_flows(spark, tables.data_dir),
        [
            (
                USDC,
                day(0),
                4,
                2,
                str(usdc_sold),
                str(usdc_bought),
                (usdc_sold + usdc_bought) / 1e18,
            ),
            (
                USDT,
                day(0),
                300,
                1,
                str(300 * MAX_UINT256),
                "0",
                300 * MAX_UINT256 / 1e18,
            ),
            (DAI, day(0), 2, 1, "40", "6", 4.6),
        ],
    )


def test_cohort_retention_counts_users_returning_after_inactive_weeks(spark, tables_of):
    # Day 4 is a Sunday, and days -2, 5 and 19 are Mondays.
    swaps = [
        (PAIR, 19, (1, 3)),
        (PAIR, 0, (1, 2)),
        (PAIR, 4, (2, 2)),
        (PAIR, 5, (3, 2)),
    ]
    swaps.append((UNKNOWN, 19, (1, 1)))
    logs = [
        v3_swap(pool, get_block_number(offset), tx, users=users)
        for tx, (pool, offset, users) in enumerate(swaps)
    ]
    tables = tables_of(
        raw_logs=logs * 2, block_headers=made_up.make_block_headers(logs)
    )
    assert_rows_equal(
        pool_user_retention(spark, tables.data_dir),
        [
            *(
                (PAIR, day(-2), week_offset, 2, active_users, active_users / 2)
                for week_offset, active_users in [(0, 2), (1, 1), (3, 1)]
            ),
            *((PAIR, day(5), week_offset, 1, 1, 1.0) for week_offset in (0, 2)),
            (UNKNOWN, day(19), 0, 1, 1, 1.0),
        ],
    )
