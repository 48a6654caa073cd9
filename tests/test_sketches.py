"""Compare sketch estimates with exact counts on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import pytest

from poolflow.operators.route_log import TIME_FRAME_BLOCKS
from poolflow.plans import features, routes, swap_logs
from tests import made_up
from tests.comparison import collect_rows
from tests.made_up import address, get_block_number, day


@pytest.fixture(scope="module")
def traffic(spark, tmp_path_factory):
    """Write logs, including duplicate and invalid ones, and return the path and the valid swaps."""
    rng = Random(3)
    swaps = [
        (
            address(pool),
            rng.choice([0, 1, 6, 7, 20, 30, 31]),
            rng.choices(range(num_users), k=2),
        )
        for pool, num_swaps, num_users in [
            (1, 12_000, 30_000),
            (2, 3000, 900),
            (3, 20, 4),
            (4, 1, 1),
        ]
        for _ in range(num_swaps)
    ]
    logs = [
        made_up.v3_swap(pool, get_block_number(offset), tx, users=users)
        for tx, (pool, offset, users) in enumerate(swaps)
    ]
    log_without_header = made_up.v3_swap(address(5), get_block_number(2), tx=10**6)
    malformed_log = made_up.v3_swap(
        address(6), get_block_number(0), tx=10**6 + 1, words=[]
    )
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("traffic"),
        raw_logs=[*logs, *logs[::9], log_without_header, malformed_log],
        block_headers=made_up.make_block_headers(logs),
    )
    return data_dir, swaps


def assert_user_estimates(estimates_df, groups: dict) -> None:
    rows = collect_rows(estimates_df)
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for *key, swap_count, approx_users in rows:
        exact_users = len({user for pair in groups[tuple(key)] for user in pair})
        assert swap_count == len(groups[tuple(key)])
        assert abs(approx_users - exact_users) <= max(2, 0.05 * exact_users)


def test_approx_monthly_users_within_tolerance(spark, traffic):
    data_dir, swaps = traffic
    groups = defaultdict(list)
    for pool, offset, users in swaps:
        for pool_key in (pool, "all"):
            groups[pool_key, f"{day(offset):%Y-%m}"].append(users)
    assert_user_estimates(swap_logs.approx_unique_users(spark, data_dir), groups)


def test_approx_rolling_users_within_tolerance(spark, traffic):
    data_dir, swaps = traffic
    groups = {
        (pool, day(end)): [
            u for p, offset, u in swaps if p == pool and end - 6 <= offset <= end
        ]
        for pool, end in {swap[:2] for swap in swaps}
    }
    assert_user_estimates(swap_logs.approx_rolling_users(spark, data_dir), groups)


def test_approx_activity_quantiles_within_rank_error(spark, tables_of):
    rng = Random(4)
    pool_types = {address(pool): "other" if pool else "Odd Type" for pool in range(900)}
    metric_rows = [
        made_up.make_metric_row(pool, offset, int(rng.paretovariate(0.7)) % 2**31)
        for pool in [*pool_types, "unknown"]
        for offset in range(32)
    ]
    pool_rows = [
        made_up.make_pool_row(pool, pool_type=pool_type)
        for pool, pool_type in pool_types.items()
    ]
    groups = defaultdict(list)
    for row in metric_rows[:-32]:
        groups[pool_types[row["pool_address"]], f"{row['metric_date']:%Y-%m}"].append(
            row["tx_count"]
        )

    data_dir = tables_of(daily_metrics=metric_rows, pools=pool_rows).data_dir
    estimates = collect_rows(features.approx_activity_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for pool_type, period, row_count, average, *quantiles in estimates:
        counts = sorted(groups[pool_type, period])
        assert (row_count, average) == (len(counts), pytest.approx(mean(counts)))
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(counts, value) + 1
            max_rank = bisect_right(counts, value)
            tolerance = 0.001 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_approx_heavy_contracts_finds_heavy_hitters_in_long_tail(spark, tables_of):
    rng, latest_block = Random(5), 1_000_000
    contracts = (
        ["hot"] * 9000
        + ["just"] * 600
        + ["JUST"] * 449
        + [f"c{n}" for n in range(19_951)]
    )
    events = [(contract, rng.choice([0, 7200, 7201, 60_000])) for contract in contracts]
    lines = [
        made_up.make_route_line(1, contract, "a", "b", latest_block - age)
        for contract, age in events
    ]
    invalid_lines = [
        made_up.make_route_line(1, "", "a", "b", 2 * latest_block),
        "hot,hot,hot",
    ]
    rng.shuffle(lines)
    data_dir = tables_of(route_lines=made_up.route_lines(lines, invalid_lines)).data_dir

    rows = collect_rows(routes.approx_heavy_contracts(spark, data_dir))
    for time_frame, max_age in TIME_FRAME_BLOCKS.items():
        counts = Counter(contract for contract, age in events if age <= max_age)
        total = counts.total()
        estimates = {
            contract: (size, count)
            for name, contract, size, count in rows
            if name == time_frame
        }
        assert all(
            contract in estimates
            for contract in counts
            if counts[contract] * 50 >= total
        )
        for contract, (size, count) in estimates.items():
            assert size == total and counts[contract] >= 0.015 * total
            assert abs(count - counts[contract]) <= 0.005 * total
