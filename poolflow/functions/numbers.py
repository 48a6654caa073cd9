"""Arithmetic helpers that Spark's column operators don't provide directly."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    shiftleft,
    struct,
    try_divide,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100, total)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for fractions of positive integers up to 2^31.

    Two distinct fractions in this range differ by at least 2^-62, so 62 fractional bits are enough
    to distinguish them, whereas a double's 53 bits of precision may not be.
    """
    shifted = shiftleft(numerator.cast("bigint"), 31)
    return struct(
        integer_divide(shifted, denominator).alias("high"),
        integer_divide(shiftleft(shifted % denominator, 31), denominator).alias("low"),
    )
