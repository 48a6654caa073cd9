"""Big integers of up to 78 digits, stored as decimal strings because they overflow Spark types."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_replace,
    substring,
    when,
)

from poolflow.functions.numbers import zero_if_null, integer_divide

MAX_DIGITS = 78
# Sums of 20-digit limbs fit Spark's maximum decimal precision for groups of up to 10^18 rows.
LIMB_DIGITS = 20


def is_amount(text: Column) -> Column:
    """Check for an optional minus sign followed by 1 to 78 ASCII digits. Null input yields null."""
    return text.rlike(rf"\A-?[0-9]{{1,{MAX_DIGITS}}}\z")


def _propagate_carries(limbs: Sequence[Column]) -> tuple[Column, Column]:
    """Propagate carries across signed limbs, ordered least significant first.

    Return `(is_negative, digits)`. The digits are only valid if the total is non-negative.
    """
    base = lit(Decimal(10**LIMB_DIGITS))
    carry = lit(0).cast("bigint")
    limb_strings = []
    for limb in limbs:
        remainder = pmod(limb + carry, base)
        limb_strings.append(lpad(remainder.cast("string"), LIMB_DIGITS, "0"))
        carry = integer_divide(limb + carry - remainder, base)
    digits = concat(carry.cast("string"), *reversed(limb_strings))
    return carry < 0, regexp_replace(digits, r"\A0+(?=[0-9])", "")


def exact_sum(amount: Column) -> Column:
    """Aggregate integer strings into their exact sum, as a string without leading zeros.

    Inputs must be null or satisfy `is_amount`. Each limb uses the built-in `sum`, so Spark can
    apply map-side partial aggregation.
    """
    limb_count = MAX_DIGITS // LIMB_DIGITS + 1
    digits = lpad(ltrim(amount, lit("-")), limb_count * LIMB_DIGITS, "0")
    limb_sums = []
    for index in reversed(range(limb_count)):
        limb = substring(digits, 1 + index * LIMB_DIGITS, LIMB_DIGITS).cast(
            "decimal(28, 0)"
        )
        limb_sums.append(
            zero_if_null(F.sum(when(amount.startswith("-"), -limb).otherwise(limb)))
        )
    is_negative, total = _propagate_carries(limb_sums)
    _, negated_total = _propagate_carries([-limb for limb in limb_sums])
    return when(is_negative, concat(lit("-"), negated_total)).otherwise(total)
