"""Block time constants, chain configuration and block range utilities."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from poolflow.errors import InvalidInputError

BLOCK_SECONDS = 12
BLOCKS_PER_HOUR = 300
BLOCKS_PER_DAY = 7200

EVENTS = ("v3_swap", "v2_swap", "curve_swap", "v4_swap", "pool_created")
CONTRACTS = ("weth", "factory", "v4_manager", "price_pool")
MAX_SETTINGS = 10_000


@dataclass(frozen=True)
class ChainConfig:
    """Event topics and contract addresses used by the jobs, as lowercase hex strings."""

    topics: dict[str, str]
    weth: str
    factory: str
    v4_manager: str
    price_pool: str
    stablecoins: list[str]
    aggregators: list[str]
    watched_pools: list[str]

    @classmethod
    def from_table(cls, settings_df: DataFrame) -> "ChainConfig":
        """Collect the settings to the driver so queries can use literals instead of joins."""
        rows = settings_df.take(MAX_SETTINGS + 1)
        if len(rows) > MAX_SETTINGS:
            raise InvalidInputError(
                f"chain_config has more than {MAX_SETTINGS} settings"
            )
        values = {row.setting: row.hex_value for row in rows}
        if missing := [name for name in EVENTS + CONTRACTS if name not in values]:
            raise InvalidInputError(
                f"chain_config lacks the settings {', '.join(missing)}"
            )

        def get_addresses(kind: str) -> list[str]:
            return sorted({row.hex_value for row in rows if row.kind == kind})

        return cls(
            topics={event: values[event] for event in EVENTS},
            stablecoins=get_addresses("stablecoin"),
            aggregators=get_addresses("aggregator"),
            watched_pools=get_addresses("watched_pool"),
            **{contract: values[contract] for contract in CONTRACTS},
        )


@dataclass(frozen=True, order=True)
class BlockRange:
    """An inclusive range of block numbers from `first` to `last`."""

    first: int
    last: int

    @classmethod
    def starting_at(cls, first: int, length: int) -> "BlockRange":
        """Create a range of `length` consecutive blocks starting at `first`."""
        return cls(first, first + length - 1)

    def without_first(self) -> "BlockRange":
        """Return the range excluding its first block."""
        return BlockRange(self.first + 1, self.last)

    def holds(self, column: str = "block_number") -> Column:
        """Return a range predicate that can be pushed down to the Parquet scan."""
        return col(column).between(self.first, self.last)


ALL_BLOCKS = BlockRange(-(2**63), 2**63 - 1)
NO_BLOCKS = BlockRange(0, -1)


@dataclass(frozen=True)
class ChainHead:
    """The number and timestamp of the latest block that has a header."""

    block: int
    time: datetime

    def estimate_block(self, day: date) -> int:
        """Estimate the block number at UTC midnight on `day`, assuming no missed slots."""
        midnight = datetime.combine(day, time.min, UTC)
        return self.block + (midnight - self.time) // timedelta(seconds=BLOCK_SECONDS)


def trailing_blocks(head: ChainHead | None, days: int) -> BlockRange:
    """Return the range covering the chain head and the preceding `days` days of blocks."""
    return (
        BlockRange(head.block - days * BLOCKS_PER_DAY, head.block)
        if head
        else NO_BLOCKS
    )
