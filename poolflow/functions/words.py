"""Column functions for decoding the 256-bit ABI words in event logs.

A word is 64 hex digits, upper or lower case. No Spark numeric type holds 256 bits, so integers are
represented as *hex literals* such as `0x01f` and `-0x01f`. These are lossless and cheap to shuffle,
and are converted to decimal strings, doubles or exact sums only where the output requires it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    java_method,
    left,
    lit,
    lower,
    lpad,
    ltrim,
    octet_length,
    rpad,
    rtrim,
    shiftleft,
    shiftright,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

WORD_DIGITS = 64
ADDRESS_DIGITS = 40

# `translate` tables that map a hex digit d to 15 - d and 16 - d respectively.
FIFTEENS_COMPLEMENT = ("0123456789abcdefABCDEF", "fedcba9876543210543210")
SIXTEENS_COMPLEMENT = ("123456789abcdefABCDEF", "fedcba987654321654321")

# A sum of 24-bit limbs fits in a bigint for groups of up to 2^39 rows.
LIMB_DIGITS = 6
LIMB_BITS = 4 * LIMB_DIGITS

# Bundled with Spark; its `createBigInteger` parses hex literals of any length.
BIG_INTEGER_PARSER = "org.apache.commons.lang3.math.NumberUtils"


def _byte_substring(
    text: Column, start: Column | int, length: int = 2**31 - 1
) -> Column:
    """Slice an ASCII string by byte offset, avoiding `substring`'s scan of preceding characters."""
    return substring(text.cast("binary"), start, length).cast("string")


def _is_hex(text: Column) -> Column:
    # `unhex` returns null for non-hex input and is several times faster than a regex.
    has_prefix = text.startswith("0x") | text.startswith("0X")
    return has_prefix & unhex(_byte_substring(text, 3)).isNotNull()


def is_one_word(text: Column) -> Column:
    """Check whether the string is `0x` followed by exactly one word."""
    return octet_length(text).eqNullSafe(2 + WORD_DIGITS) & _is_hex(text)


def is_word_aligned(text: Column) -> Column:
    """Check whether the string is `0x` followed by zero or more complete words."""
    return (octet_length(text) % WORD_DIGITS == 2) & _is_hex(text)


def has_words(text: Column, count: int) -> Column:
    """Check whether a `0x`-prefixed string is long enough to hold `count` words."""
    return octet_length(text) >= 2 + WORD_DIGITS * count


def word_at(text: Column, index: int) -> Column:
    """Return the word at a zero-based index in a `0x`-prefixed string."""
    return _byte_substring(text, 3 + WORD_DIGITS * index, WORD_DIGITS)


def to_address(word: Column) -> Column:
    """Extract the lowercase address from the last 20 bytes of a word or topic."""
    return concat(lit("0x"), lower(_byte_substring(word, -ADDRESS_DIGITS)))


def is_negative(word: Column) -> Column:
    """Check whether a signed word has its sign bit set."""
    return word >= "8"


def is_zero(word: Column) -> Column:
    """Check whether a word is zero."""
    return word == "0" * WORD_DIGITS


def to_int24(word: Column) -> Column:
    """Decode the low 24 bits of a word as a signed int."""
    return shiftright(
        shiftleft(conv(_byte_substring(word, -6), 16, 10).cast("int"), 8), 8
    )


def to_index(word: Column) -> Column:
    """Decode a word as an array index, or null if it is negative or does not fit in 24 bits."""
    in_range = word.startswith("0" * (WORD_DIGITS - 6))
    return when(in_range, conv(_byte_substring(word, -6), 16, 10).cast("int"))


def _strip_padding(word: Column, pad_digit: str) -> Column:
    """Strip most leading padding. Checking three fixed widths is much cheaper than `ltrim`."""
    trimmed_width = lit(WORD_DIGITS)
    for width in (40, 28, 20):
        trimmed_width = when(
            word.startswith(pad_digit * (WORD_DIGITS - width + 1)), width
        ).otherwise(trimmed_width)
    return _byte_substring(word, -trimmed_width)


def unsigned(word: Column) -> Column:
    """Convert an unsigned word to a hex literal."""
    return concat(lit("0x"), _strip_padding(word, "0"))


def signed(word: Column) -> Column:
    """Convert a two's complement word to a hex literal."""
    # To negate, keep trailing zeros, subtract the last nonzero digit from 16 and the rest from 15.
    digits = _strip_padding(word, "f")
    significant = when(word.endswith("0"), rtrim(digits, lit("0"))).otherwise(digits)
    high = translate(
        left(significant, octet_length(significant) - 1), *FIFTEENS_COMPLEMENT
    )
    low = translate(_byte_substring(significant, -1), *SIXTEENS_COMPLEMENT)
    negated = rpad(concat(high, low), octet_length(digits), "0")
    return when(is_negative(word), concat(lit("-0x"), negated)).otherwise(
        unsigned(word)
    )


def to_decimal_text(literal: Column) -> Column:
    """Convert a hex literal of any size to an exact decimal string.

    Apply this last, because Catalyst cannot push filters down past a reflection call.
    """
    parsed = java_method(lit(BIG_INTEGER_PARSER), lit("createBigInteger"), literal)
    return when(literal.isNotNull(), parsed)


def to_double(literal: Column) -> Column:
    """Convert a hex literal to the nearest double using hexadecimal floating-point notation."""
    return concat(literal, lit("p0")).cast("double")


def absolute_sum(
    literal: Column, subtrahend: Column | None = None, digits: int = WORD_DIGITS
) -> Column:
    """Aggregate function that returns the exact sum of absolute values as a hex literal.

    Each literal has at most `digits` digits. If `subtrahend` is given, its absolute value is
    subtracted in each row; it must be null or no larger in magnitude than `literal`. Each limb uses
    the built-in `sum`, which allows map-side partial aggregation. Carries and borrows are
    propagated once per group.
    """

    def extract_limb(value: Column, offset: int) -> Column:
        limb_hex = _byte_substring(
            substring_index(value, "x", -1), -offset - LIMB_DIGITS, LIMB_DIGITS
        )
        return coalesce(conv(limb_hex, 16, 10).cast("bigint"), lit(0))

    carry, result_limbs = lit(0).cast("bigint"), []
    for offset in range(0, digits, LIMB_DIGITS):
        term = (
            extract_limb(literal, offset)
            if subtrahend is None
            else extract_limb(literal, offset) - extract_limb(subtrahend, offset)
        )
        total = coalesce(F.sum(term), lit(0)) + carry
        result_limbs.append(
            lpad(F.hex(total.bitwiseAND(2**LIMB_BITS - 1)), LIMB_DIGITS, "0")
        )
        carry = shiftright(total, LIMB_BITS)
    return concat(lit("0x"), F.hex(carry), *reversed(result_limbs))


def descending_sort_key(decimal_text: Column) -> Column:
    """Build a key that sorts unsigned decimal strings of any length in descending numeric order."""
    digits = ltrim(decimal_text, lit("0"))
    return struct(
        (-F.length(digits)).alias("length"),
        translate(digits, "0123456789", "9876543210").alias("digits"),
    )
