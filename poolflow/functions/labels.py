"""Categorical labels for pools and their daily metrics.

The daily export and the stablecoin datasets label the same four features using different schemes.
Both have downstream consumers, so both are maintained here.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, size, split, trim, upper, when

from poolflow.chain import ChainConfig

LABEL_COLUMNS = (
    "stablecoin_pair_type",
    "activity_level",
    "pool_maturity",
    "volatility_level",
)
POOL_TYPES = ("eth_paired", "stablecoin", "other")


@dataclass(frozen=True)
class LabelBins:
    """Labelled bins with ascending upper bounds. Values beyond the last bin get the `top` label."""

    steps: tuple[tuple[str | None, int | Fraction], ...]
    top: str
    inclusive: bool

    def label(self, value: Column) -> Column:
        """Return the bin label for a value."""
        return self._first_step(lambda limit: (value, lit(limit)))

    def label_root(self, numerator: Column, denominator: Column) -> Column:
        """Return the bin label for sqrt(numerator / denominator), using exact integer math."""
        return self._first_step(
            lambda limit: (
                numerator * limit.denominator**2,
                denominator * limit.numerator**2,
            )
        )

    def _first_step(
        self, get_operands: Callable[[int | Fraction], tuple[Column, Column]]
    ) -> Column:
        result = lit(self.top)
        for label, limit in reversed(self.steps):
            value, bound = get_operands(limit)
            is_within_bound = value <= bound if self.inclusive else value < bound
            result = when(is_within_bound, lit(label)).otherwise(result)
        return result


@dataclass(frozen=True)
class PairVocabulary:
    """Symbols used to classify pool names, in addition to the major USD and euro stablecoins."""

    yield_bearing: tuple[str, ...]
    minor_usd: tuple[str, ...]
    not_a_pair: str


# Bins for the daily export.
EXPORT_ACTIVITY_BINS = LabelBins((("low", 5), ("medium", 20)), "high", inclusive=False)
EXPORT_MATURITY_BINS = LabelBins(
    (("new", 7), ("young", 30), ("mature", 90)), "established", inclusive=False
)
EXPORT_VOLATILITY_BINS = LabelBins(
    (("low_vol", Fraction("0.3")), ("medium_vol", Fraction("0.7"))),
    "high_vol",
    inclusive=False,
)

# Bins for the stablecoin datasets. Values in a None bin get a null label.
STABLECOIN_ACTIVITY_BINS = LabelBins(
    ((None, 0), ("very_low", 1), ("low", 5), ("medium", 20)), "high", inclusive=True
)
STABLECOIN_MATURITY_BINS = LabelBins(
    EXPORT_MATURITY_BINS.steps, "established", inclusive=True
)
STABLECOIN_VOLATILITY_BINS = LabelBins(
    ((None, 0), ("stable", 2), ("low_vol", 10), ("medium_vol", 50)),
    "high_vol",
    inclusive=True,
)
MODELLING_MATURITY_BINS = LabelBins(
    ((None, 0), *EXPORT_MATURITY_BINS.steps), "established", inclusive=True
)

# Uppercase stablecoin symbols. The first list is for the daily export; the rest classify pool names.
STABLE_SYMBOLS = "USDC USDT DAI FRAX BUSD TUSD USDP GUSD LUSD USDD GHO PYUSD".split()
MAJOR_USD_SYMBOLS = ("USDC", "USDT", "DAI", "FRAX")
EURO_SYMBOLS = ("EUROC", "EURT")
BASIC_VOCABULARY = PairVocabulary(
    yield_bearing=("USDE", "SUSDE", "USDS", "SUSDS"),
    minor_usd=("TUSD", "GUSD", "PYUSD", "GHO", "FRXUSD"),
    not_a_pair="other",
)
EXTENDED_VOCABULARY = PairVocabulary(
    yield_bearing=(*BASIC_VOCABULARY.yield_bearing, "OUSD", "SYRUPUSDC"),
    minor_usd=(
        *BASIC_VOCABULARY.minor_usd,
        "RLUSD",
        "MUSD",
        "USDP",
        "USDD",
        "USTC",
        "WCUSD",
    ),
    not_a_pair="unknown",
)


def is_stable_pair(token0: Column, token1: Column, config: ChainConfig) -> Column:
    """Check whether both token addresses are configured stablecoins (case-insensitive)."""
    return lower(token0).isin(config.stablecoins) & lower(token1).isin(
        config.stablecoins
    )


def pool_type(token0: Column, token1: Column, config: ChainConfig) -> Column:
    """Classify a pool by its token addresses, since symbols are easily spoofed."""
    return (
        when(lit(config.weth).isin(lower(token0), lower(token1)), "eth_paired")
        .when(is_stable_pair(token0, token1, config), "stablecoin")
        .otherwise("other")
    )


def pair_type_by_symbols(symbol0: Column, symbol1: Column) -> Column:
    """Classify a pair by whether both, one or neither of its symbols is a stablecoin."""
    is_stable0, is_stable1 = (
        upper(symbol).isin(STABLE_SYMBOLS) for symbol in (symbol0, symbol1)
    )
    return (
        when(is_stable0 & is_stable1, "stable_stable")
        .when(is_stable0 | is_stable1, "stable_other")
        .otherwise("other")
    )


def pair_type_by_name(name: Column, vocabulary: PairVocabulary) -> Column:
    """Derive the stablecoin pair type from a pool name in `A/B` format."""
    parts = split(name, "/")
    symbol0, symbol1 = (upper(trim(get(parts, index))) for index in (0, 1))

    def both_in(symbols: tuple[str, ...]) -> Column:
        return symbol0.isin(*symbols) & symbol1.isin(*symbols)

    def either_in(symbols: tuple[str, ...]) -> Column:
        return symbol0.isin(*symbols) | symbol1.isin(*symbols)

    return (
        when(name.isNull() | (size(parts) != 2), vocabulary.not_a_pair)
        .when(both_in(MAJOR_USD_SYMBOLS), "major_usd")
        .when(either_in(vocabulary.yield_bearing), "yield_bearing")
        .when(either_in(EURO_SYMBOLS), "eur_stablecoin")
        .when(both_in(MAJOR_USD_SYMBOLS + vocabulary.minor_usd), "mixed_usd")
        .otherwise("other")
    )
