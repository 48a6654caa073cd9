"""Factories for small test input tables. All addresses, hashes and amounts are synthetic."""

import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolflow.chain import CONTRACTS, EVENTS
from poolflow.sources.schemas import INPUT_SCHEMAS


def address(number: int) -> str:
    """Return a lowercase address that contains hex letters. Addresses sort in the order of `number`."""
    return f"0xab{number:038x}"


def to_mixed_case(text: str) -> str:
    return text[:2] + text[2:].upper()


def tx_hash(number: int) -> str:
    return f"0x{number:064x}"


def word(value: int | str) -> str:
    """Encode an integer or address as an ABI word of 64 hex digits."""
    return f"{(int(value, 16) if isinstance(value, str) else value) % 2**256:064x}"


TOPICS = {event: f"0xfe{i:062x}" for i, event in enumerate(EVENTS)}
WETH, FACTORY, V4_MANAGER, PRICE_POOL = (address(9000 + i) for i in range(4))
STABLECOINS = USDC, USDT, DAI = [address(9100 + i) for i in range(3)]
AGGREGATORS = [address(9200), address(9201)]
WATCHED_POOLS = [address(9300 + i) for i in range(3)]

FIRST_DAY = date(2025, 1, 1)
FIRST_BLOCK = 20_000_000


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def get_block_number(day_offset: int, block_offset: int = 0) -> int:
    return FIRST_BLOCK + 7200 * day_offset + block_offset


def header(block: int, delay_seconds: int = 0) -> dict:
    seconds = 12 * (block - FIRST_BLOCK) + delay_seconds
    block_time = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    return {"block_number": block, "block_time": block_time}


def make_block_headers(logs: Iterable[dict]) -> list[dict]:
    return [header(entry["block_number"]) for entry in logs]


def log(
    event: str | None,
    emitter: str,
    block: int,
    tx: int,
    index: int = 0,
    topics: Iterable[int | str] = (),
    words: Iterable[int | str] = (),
) -> dict:
    return {
        "block_number": block,
        "tx_hash": tx_hash(tx),
        "log_index": index,
        "address": emitter,
        "topics": (
            [TOPICS[event], *(f"0x{word(topic)}" for topic in topics)] if event else []
        ),
        "payload": "0x" + "".join(map(word, words)),
    }


def v3_swap(
    pool: str,
    block: int,
    tx: int,
    index: int = 0,
    users: tuple[int, int] = (1, 2),
    words: Iterable[int] = (5, -5, 2**96, 10**18, 0),
) -> dict:
    return log("v3_swap", pool, block, tx, index, map(address, users), words)


def make_contract_row(
    pool: str, token0: str | None = USDC, token1: str | None = USDT, **others
) -> dict:
    state = {"reserve0": "1000000", "reserve1": "2000000000000000000", "liquidity": "7"}
    state["slot0"] = {"sqrt_price_x96": str(2**96), "tick": 0}
    pool_config = {"protocol": "v3", "token0": token0, "token1": token1, "fee": 500}
    return {"pool_address": pool} | pool_config | state | others


def make_token_row(
    token_address: str, symbol: str | None, decimals: int | None = 18
) -> dict:
    metadata = {"symbol": symbol, "token_name": "Token", "decimals": decimals}
    return {"token_address": token_address} | metadata


def make_pool_row(pool: str, **others) -> dict:
    created_at = datetime(2024, 1, 1, tzinfo=UTC)
    return {
        "pool_address": pool,
        "token0": USDC,
        "token1": USDT,
        "token0_symbol": "USDC",
        "token1_symbol": "USDT",
        "fee_tier": 500,
        "pool_type": "stablecoin",
        "created_at": created_at,
        "updated_at": created_at,
    } | others


def make_metric_row(pool: str, day_offset: int, tx_count: int) -> dict:
    counts = {"tx_count": tx_count, "unique_users": (tx_count + 1) // 2}
    return {"pool_address": pool, "metric_date": day(day_offset)} | counts


def make_swap_file_row(
    pool: str | None, day_offset: int, tx: int, file_lag_days: int = 0, **others
) -> dict:
    return {
        "file_name": f"stablecoin_txs_{day(day_offset + file_lag_days)}.csv",
        "block_number": get_block_number(day_offset),
        "tx_hash": tx_hash(tx),
        "pool_address": pool,
        "swap_date": day(day_offset),
    } | others


def make_route_line(
    tx: int, pool: str, token_in: str, token_out: str, block: int, short=False
) -> str:
    line = f"{tx_hash(tx)},{pool},{token_in},{token_out},{block}"
    return line if short else f"{line},Curve,,,"


def make_line_rows(texts: Iterable[str], first_id: int = 1, **others) -> list[dict]:
    lines = enumerate(texts, first_id)
    return [{"line_id": line_id, "line_text": text} | others for line_id, text in lines]


def route_lines(rolling: Iterable[str] = (), fresh: Iterable[str] = ()) -> list[dict]:
    return make_line_rows(rolling, folder="rolling") + make_line_rows(
        fresh, 10**6, folder="fresh"
    )


def _settings() -> list[dict]:
    contracts = dict(
        zip(CONTRACTS, (WETH, FACTORY, V4_MANAGER, PRICE_POOL), strict=True)
    )
    addresses_by_kind = {
        "stablecoin": STABLECOINS,
        "aggregator": AGGREGATORS,
        "watched_pool": WATCHED_POOLS,
    }
    rows = [(name, "event", topic) for name, topic in TOPICS.items()]
    rows += [(name, "contract", value) for name, value in contracts.items()]
    rows += [
        (f"{kind}_{value}", kind, value)
        for kind, values in addresses_by_kind.items()
        for value in values
    ]
    return [
        {"setting": name, "kind": kind, "hex_value": value}
        for name, kind, value in rows
    ]


def append_parquet_file(data_dir: str | Path, table: str, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:05d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    # Streaming file sources order files by modification time, so each file needs a distinct one.
    os.utime(path, (path.stat().st_mtime + part_number,) * 2)


def write_tables(data_dir: str | Path, **rows: Iterable[dict]) -> str:
    """Write the default chain config and the given rows, creating all other input tables empty."""
    for table in INPUT_SCHEMAS:
        append_parquet_file(
            data_dir, table, {"chain_config": _settings(), **rows}.get(table, ())
        )
    return str(data_dir)
