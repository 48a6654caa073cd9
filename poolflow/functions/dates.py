"""Days and months. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
UNIX_EPOCH_ORDINAL = 719_163


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def month_of(day: Column) -> Column:
    """The month of a date, as YYYY-MM."""
    return substring_index(day.cast("string"), "-", 2)


def to_ordinal(day: Column) -> Column:
    """The proleptic Gregorian ordinal of a date; 0001-01-01 is day 1."""
    return unix_date(day) + UNIX_EPOCH_ORDINAL
