"""Conversions for token amounts, pool prices and fees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

DEFAULT_DECIMALS = 18
WEI_PER_ETH = 1e18


def token_units(raw_amount: Column, decimals: Column) -> Column:
    """Convert a raw amount to token units using the token's decimals."""
    return raw_amount.cast("double") / F.pow(lit(10.0), decimals)


def raw_price(sqrt_price_x96: Column) -> Column:
    """Return the price of token0 in token1, in raw units (not adjusted for decimals)."""
    return F.pow(sqrt_price_x96.cast("double") / 2.0**96, 2)


def token_price(sqrt_price_x96: Column, decimals0: Column, decimals1: Column) -> Column:
    """Return the decimal-adjusted price of token0 in token1, or null if it is zero or missing."""
    price = raw_price(sqrt_price_x96) * F.pow(lit(10.0), decimals0 - decimals1)
    return nullif(price, lit(0.0))


def fee_fraction(fee: Column) -> Column:
    """Convert a fee in parts per million to a fraction, e.g. 3000 to 0.003."""
    return fee / 1_000_000


def fee_percent(fee: Column) -> Column:
    """Convert a fee in parts per million to a percentage, e.g. 3000 to 0.3."""
    return fee / 10_000
