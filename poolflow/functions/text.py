"""String expressions for normalizing and formatting addresses, symbols and pool names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, length, lit, lower, substring, when

ASCII_WHITESPACE = " \t\n\v\f\r"

# Placeholders for missing symbols and pool names.
UNKNOWN_SYMBOL = "UNKNOWN"
UNKNOWN_POOL = "Unknown Pool"
PLACEHOLDER_SYMBOLS = {"token0_symbol": "TOKEN0", "token1_symbol": "TOKEN1"}


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, including tabs and newlines."""
    # `btrim` scans the whole string, so check the first and last bytes to skip it for most rows.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= lit(b"!"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(ASCII_WHITESPACE)))


def normalize_address(address: Column) -> Column:
    """Trim and lowercase an address to match the format used in the stored tables."""
    return lower(trim_whitespace(address))


def short_address(address: Column) -> Column:
    """An address cut for display, as in `0x1234...abcd`."""
    abbreviated = concat(
        substring(address, 1, 6), lit("..."), substring(address, -4, 4)
    )
    return when(length(address) < 15, address).otherwise(abbreviated)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace a null or empty string with `default`."""
    return when(text != "", text).otherwise(default)


def pair_name(symbol0: Column, symbol1: Column) -> Column:
    """Format two symbols as `A/B`."""
    return concat(symbol0, lit("/"), symbol1)


def pool_name(symbol0: Column, symbol1: Column) -> Column:
    """Return the pool name as `A/B`, or `UNKNOWN_POOL` if either symbol is null or empty."""
    has_both_symbols = (symbol0 != "") & (symbol1 != "")
    return when(has_both_symbols, pair_name(symbol0, symbol1)).otherwise(UNKNOWN_POOL)
