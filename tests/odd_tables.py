"""Generate a small chain dataset of edge cases: nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted logs and lines. Values are sampled from
short lists of edge cases so that they collide and occur in combination.
"""

from datetime import timedelta
from random import Random

from tests import made_up
from tests.made_up import (
    AGGREGATORS,
    FACTORY,
    PRICE_POOL,
    STABLECOINS,
    USDC,
    V4_MANAGER,
    WATCHED_POOLS,
    WETH,
    address,
    get_block_number,
    to_mixed_case,
)

HEAD_BLOCK = get_block_number(153, 6000)
POOLS = [PRICE_POOL, *WATCHED_POOLS, *map(address, range(1, 37))]
TOKENS = [WETH, *STABLECOINS, *map(address, range(500, 512))]
SYMBOLS = [
    None,
    "",
    "USDC",
    "dai",
    " DAI ",
    "sUSD",
    "GHO",
    "A,B",
    'Q"T',
    "L/P",
    "月兎",
    "🦦" * 21,
]
POOL_NAMES = [
    None,
    "",
    "USDC/USDT",
    "USDT/USDC",
    "usdc / dai",
    "SUSDE/X",
    "EURT/DAI",
    "GHO/USDC",
]
POOL_NAMES += ["OUSD/DAI", "USDP/USDC", "A/B/C", "USDC-DAI", "/", "\tDAI/USDC"]
POOL_NAMES += ["é/🦦", "ｚ/🦦", 'A,"B/\nC']
SIGNED_VALUES = [
    0,
    1,
    -1,
    -16,
    255,
    -256,
    10**18,
    -(10**18),
    2**63,
    -(2**64),
    2**255 - 1,
    -(2**255),
]
SQRT_PRICES = [0, 1, 2**90, 2**96, 3 * 2**96, 2**110, 2**160 - 1]
COIN_INDEXES = [0, 0, 1, 1, 2, 3, 8, -1, 2**32, 2**200]
TICKS = [0, 1, -1, 2**23 - 1, -(2**23), 2**24 + 5]
BOUNDARY_BLOCKS = [
    HEAD_BLOCK - lookback + delta
    for lookback in (0, 7200, 215500, 216000)
    for delta in (-1, 0, 1)
]
LOG_DAY_OFFSETS = [
    0,
    1,
    2,
    4,
    5,
    14,
    31,
    58,
    59,
    60,
    73,
    89,
    90,
    104,
    130,
    134,
    151,
    152,
]


def _maybe_mixed_case(rng: Random, text: str | None) -> str | None:
    return to_mixed_case(text) if text and rng.random() < 0.5 else text


def _maybe_null(rng: Random, value, probability: float = 0.1):
    return None if rng.random() < probability else value


def _maybe_corrupt_log(rng: Random, log: dict) -> dict:
    topics, payload = log["topics"], log["payload"]
    corruptions = [
        {"payload": None},
        {"payload": "0x"},
        {"payload": payload[:-1]},
        {"payload": payload[:-64]},
        {"payload": payload[:-1] + "g"},
        {"payload": payload[:-2] + "é"},
        {"payload": payload + "\n"},
        {"payload": "00" + payload[2:]},
        {"payload": payload + "f" * 64 * 300},
        {"payload": payload.upper(), "topics": [topic.upper() for topic in topics]},
        {"topics": topics[:-1]},
        {"topics": [*topics, None]},
        {"topics": [*topics, "0x12"]},
        {"topics": [*topics, "0x" + "z" * 64]},
        {"topics": [*topics, *topics[-1:]]},
    ]
    return log | rng.choice(corruptions) if rng.random() < 0.2 else log


def _generate_event(rng: Random) -> tuple:
    """Return a random event's name, emitter address, indexed topics and payload words."""
    users = [address(rng.randrange(700, 706)) for _ in range(2)]
    pool = rng.choice(POOLS[:4] if rng.random() < 0.4 else POOLS)
    v3_words = [
        *rng.choices(SIGNED_VALUES, k=2),
        *rng.choices(SQRT_PRICES, k=2),
        rng.choice(TICKS),
    ]
    curve_words = rng.choices(COIN_INDEXES, k=rng.choice([2, 3, 4, 4, 5]))
    creation_args = [*rng.choices(TOKENS[:4], k=2), 500, 10, rng.choice(POOLS)]
    num_indexed = rng.randrange(6)
    events = [
        *[("v3_swap", pool, users, v3_words)] * 8,
        ("v2_swap", pool, users, rng.choices([0, 10, 11, 2**255, 2**256 - 1], k=4)),
        *[("curve_swap", pool, users[:1], curve_words)] * 2,
        ("v4_swap", rng.choice([V4_MANAGER, pool]), users, [1] * 6),
        (
            "pool_created",
            rng.choice([FACTORY, pool]),
            creation_args[:num_indexed],
            creation_args[num_indexed:],
        ),
        *[(None, aggregator, [], []) for aggregator in AGGREGATORS],
    ]
    return rng.choice(events)


def _generate_logs_and_headers(rng: Random) -> tuple[list[dict], list[dict]]:
    blocks = [
        get_block_number(day, offset)
        for day in LOG_DAY_OFFSETS
        for offset in (-1, 0, 1, 3600, 7199, 7200)
    ]
    blocks = sorted({*blocks, *BOUNDARY_BLOCKS})
    logs = []
    for tx in range(500):
        block = rng.choice(blocks)
        for index in rng.sample(range(8), rng.randint(1, 4)):
            event, emitter, topics, words = _generate_event(rng)
            log = made_up.log(
                event, _maybe_mixed_case(rng, emitter), block, tx, index, topics, words
            )
            logs += [_maybe_corrupt_log(rng, log)] * rng.choice([1, 1, 1, 3])
    header_blocks = [
        block
        for block in blocks
        if block == HEAD_BLOCK or (block < HEAD_BLOCK and rng.random() < 0.85)
    ]
    logs += [
        made_up.v3_swap(PRICE_POOL, block, tx=block, index=4)
        for block in header_blocks[1:]
    ]
    headers = [
        made_up.header(block, rng.choice([0, 0, 0, 5, 30])) for block in header_blocks
    ]
    return rng.sample(logs, len(logs)), rng.sample(headers * 2, 2 * len(headers))


def _generate_contracts(rng: Random) -> list[dict]:
    contracts = [
        made_up.make_contract_row(
            PRICE_POOL, *rng.sample([to_mixed_case(WETH), USDC], 2)
        )
    ]
    for pool in rng.sample(POOLS[1:], len(POOLS) - 4):
        pair = rng.choice(TOKENS[:4]), rng.choice(rng.choice([TOKENS[:4], TOKENS]))
        pair = rng.sample(rng.choice([pair, pair, rng.choices(TOKENS, k=2)]), 2)
        coins = rng.choices([*TOKENS, None, "0x" + "0" * 40], k=rng.randrange(6))
        amounts = ["0", "9", "10", "0010", str(10**45), str(10**45 + 1)]
        fields = {
            "token0": _maybe_mixed_case(rng, pair[0]),
            "token1": _maybe_mixed_case(rng, pair[1]),
            "fee": rng.choice([0, 500, 3000]),
            "coins": [_maybe_mixed_case(rng, coin) for coin in coins],
            "slot0": {"sqrt_price_x96": _maybe_null(rng, str(rng.choice(SQRT_PRICES)))},
            **{
                name: rng.choice(amounts)
                for name in ("reserve0", "reserve1", "liquidity")
            },
        }
        fields = {name: _maybe_null(rng, value, 0.06) for name, value in fields.items()}
        protocol = rng.choice(["v3", "v3", "v3", "v2", "curve"])
        contracts.append(made_up.make_contract_row(pool, protocol=protocol, **fields))
    return contracts


def _generate_tokens(rng: Random) -> list[dict]:
    return [
        made_up.make_token_row(
            token, rng.choice(SYMBOLS), rng.choice([None, 0, 6, 18, 24])
        )
        | {"token_name": _maybe_null(rng, "Token", 0.2)}
        for token in rng.sample(TOKENS, len(TOKENS) - 2)
    ]


def _generate_stored_pools(rng: Random) -> list[dict]:
    return [
        made_up.make_pool_row(
            pool,
            token0_symbol=rng.choice(SYMBOLS),
            token1_symbol=rng.choice(SYMBOLS[:5]),
            fee_tier=rng.choice([0, 100, 3000]),
            pool_type=rng.choice(
                ["stablecoin", "stablecoin", "eth_paired", "other", "Stablecoin"]
            ),
        )
        for pool in [PRICE_POOL, *rng.sample(POOLS[1:], 26)]
    ]


def _generate_metrics(rng: Random) -> list[dict]:
    days = [offset for offset in range(-95, 6) if offset not in (-40, -3)]
    # The last two patterns have a population standard deviation of exactly 0.3 and 0.7 times their mean.
    count_patterns = [
        [0],
        [5],
        [4, 5, 19, 20],
        [0, 0, 1, 3],
        [2**31 - 1, 2**31 - 2, 2**31 - 3],
    ]
    count_patterns += [[26, 14, 23, 17, 29, 11, 20], [39, 1, 35, 5, 30, 10, 20]]
    rows = []
    for pool_index, pool in enumerate(POOLS[:30]):
        counts = count_patterns[pool_index % len(count_patterns)]
        pool_days = (
            days
            if pool_index < 9
            else sorted(rng.sample(days, rng.choice([1, 2, 6, 7, 8, 50, 98])))
        )
        rows += [
            made_up.make_metric_row(
                pool, offset, counts[(day_index + pool_index) % len(counts)]
            )
            for day_index, offset in enumerate(pool_days)
        ]
    return rng.sample(rows, len(rows))


def _generate_stored_swaps(rng: Random, logs: list[dict]) -> list[dict]:
    keys = sorted({(log["tx_hash"], log["address"].lower()) for log in logs})
    latest_time = made_up.header(get_block_number(10))["block_time"]
    ages = [
        timedelta(days, microseconds=delta)
        for days in (1, 90, 130)
        for delta in (-1, 0, 1)
    ]
    return [
        {
            "swap_id": swap_id,
            "block_number": 1,
            "block_time": latest_time - (rng.choice(ages) if swap_id else timedelta()),
            "tx_hash": tx_hash,
            "pool_address": pool,
            "sender": address(1),
            "recipient": address(2),
            "amount0": _maybe_null(rng, str(rng.choice(SIGNED_VALUES)), 0.3),
        }
        for swap_id, (tx_hash, pool) in enumerate(rng.sample(keys, 120))
    ]


def _generate_swap_file_rows(rng: Random) -> list[dict]:
    rows = []
    for pool in [*POOLS[:22], to_mixed_case(POOLS[0]), "", None]:
        start = rng.choice([-2, 0, 40, 55, 58])
        num_days = rng.choice([1, 3, 4, 7, 8, 9, 96])
        for offset in {
            start,
            start + num_days - 1,
            *rng.choices(range(start, start + num_days), k=6),
        }:
            for _ in range(rng.choice([1, 1, 2, 4, 5, 6, 20, 21, 140])):
                row = made_up.make_swap_file_row(
                    pool, offset, rng.randrange(9), rng.choice([0] * 9 + [2])
                )
                row["log_index"] = rng.choice([None, 3]) if offset % 5 == 0 else None
                null_columns = rng.choice(
                    [[]] * 12 + [["tx_hash"], ["swap_date"], list(row)[1:]]
                )
                rows.append(row | dict.fromkeys(null_columns))
    file_names = [
        "stablecoin_txs_2025-02-30.csv",
        "stablecoin_txs_2025-03-05_copy.csv",
        "notes.csv",
    ]
    return rows + [
        made_up.make_swap_file_row(POOLS[1], 60, 1, file_name=name)
        for name in file_names
    ]


def _generate_pool_info(rng: Random) -> list[dict]:
    return [
        {
            "pool_address": pool,
            "token0": _maybe_null(rng, USDC),
            "token1": _maybe_null(rng, WETH),
            "symbol0": rng.choice(SYMBOLS),
            "symbol1": rng.choice(SYMBOLS),
            "fee": rng.choice([None, 0, 100]),
            "pool_name": POOL_NAMES[pool_index % len(POOL_NAMES)],
        }
        for pool_index, pool in enumerate(POOLS[2:])
    ]


def _generate_route_line(rng: Random) -> str:
    block_ages = [0, 1, 299, 300, 7199, 7200, 7201, 14400, 21600, 50400, 50401, 151200]
    block_ages += [302400, 302401, 302700, 302701, HEAD_BLOCK - 5]
    pool = rng.choice([*POOLS[:3] * 6, *POOLS, ""])
    hops_from_weth = rng.randrange(60)
    tokens = rng.choices([*TOKENS[:5], ""], k=2)
    if rng.random() < 0.2:
        tokens = [
            address(600 + hops_from_weth) if hops_from_weth else WETH,
            address(601 + hops_from_weth),
        ]
    line = made_up.make_route_line(
        rng.randrange(400),
        *(_maybe_mixed_case(rng, text) for text in (pool, *tokens)),
        HEAD_BLOCK - rng.choice(block_ages),
        short=rng.random() < 0.3,
    )
    corrupted_lines = [
        f" {line}\r",
        f"\v{line}\f",
        line + line,
        f"{line},",
        line[:150],
        f"{line}x",
        "",
    ]
    corrupted_lines += [
        f'"{line}',
        f"#{line}",
        f"{line}\xa0",
        "a,b,c,d," + "9" * 19,
        "a,b,c,d,-5",
    ]
    corrupted_lines.append(
        "Transaction Hash,Contract Address,Input Token,Output Token,Block Number"
    )
    return rng.choice(corrupted_lines) if rng.random() < 0.2 else line


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Return edge-case rows for the input tables, keyed by table name."""
    rng = Random(seed)
    logs, headers = _generate_logs_and_headers(rng)
    padding = ["", "", " ", "\t", "\r", "\v", "\xa0"]
    listed_pools = [*rng.choices(POOLS, k=70), "", address(404), POOLS[0][:20]]
    rolling, fresh = (
        [_generate_route_line(rng) for _ in range(count)] for count in (900, 40)
    )
    return {
        "raw_logs": logs,
        "block_headers": headers,
        "token_contracts": _generate_tokens(rng),
        "pool_contracts": _generate_contracts(rng),
        "pool_list": made_up.make_line_rows(
            rng.choice(padding) + _maybe_mixed_case(rng, text) + rng.choice(padding)
            for text in listed_pools
        ),
        "pools": _generate_stored_pools(rng),
        "daily_metrics": _generate_metrics(rng),
        "stored_swaps": _generate_stored_swaps(rng, logs),
        "swap_files": _generate_swap_file_rows(rng),
        "pool_info": _generate_pool_info(rng),
        "route_lines": made_up.route_lines(rolling + rolling[:90], fresh + rolling[:5]),
    }
