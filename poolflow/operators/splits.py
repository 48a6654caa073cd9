"""Exact 80/20 train/test splits that avoid single-partition sorts."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, when, xxhash64

from poolflow.operators.ordering import SortOrder, with_position

TRAIN_FRACTION = Fraction(4, 5)
MIN_DATES_FOR_DATE_SPLIT = 7
DEFAULT_SEED = 42


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def _select_training_dates(dates: Sequence[date]) -> list[date]:
    return sorted(dates)[: max(1, int(len(dates) * TRAIN_FRACTION))]


def last_training_date(df: DataFrame, date_column: str) -> Column:
    """Return the training cutoff: the last of the first 80% of distinct dates (at least one)."""
    dates = df.agg(collect_set(date_column)).collect()[0][
        0
    ]  # Bounded: one value per date
    return lit(max(_select_training_dates(dates), default=None)).cast("date")


def split_by_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Add `split`, assigning the first 80% of dates to training. The input is scanned twice."""
    is_train = col(date_column) <= last_training_date(df, date_column)
    return df.withColumn("split", _split_label(is_train))


def split_by_rows(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `split`, assigning the first 80% of each group's rows (rounded down) to training."""
    position = col("position")
    group_size = col("group_size")
    is_train = (
        position * TRAIN_FRACTION.denominator <= group_size * TRAIN_FRACTION.numerator
    )
    ranked = with_position(df, order_by, group_by)
    return ranked.select(*df.columns, _split_label(is_train).alias("split"))


def split_randomly(
    df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a pseudorandom `split` that is exactly 80/20 and independent of input row order."""
    return split_by_rows(df, [xxhash64(lit(seed), *keys), *keys])


def split_within_periods(df: DataFrame, date_column: str, period: Column) -> DataFrame:
    """Add `period`, `method` and `split`, applying a separate chronological split to each period.

    Periods with enough dates are split on a date boundary. Shorter ones are split by rows, ordered
    by date and pool, so that they still get a test set. The input is scanned more than once.
    """
    df = df.withColumn("period", period)
    dates_by_period = dict(
        df.groupBy("period").agg(collect_set(date_column)).collect()
    )  # Bounded: dates only
    short_periods = [
        name
        for name, dates in dates_by_period.items()
        if len(dates) < MIN_DATES_FOR_DATE_SPLIT
    ]
    training_dates = [
        day
        for dates in dates_by_period.values()
        for day in _select_training_dates(dates)
    ]

    result = df.filter(~col("period").isin(short_periods)).withColumns(
        {
            "method": lit("dates"),
            "split": _split_label(col(date_column).isin(training_dates)),
        }
    )
    if short_periods:
        short_period_df = df.filter(col("period").isin(short_periods)).withColumn(
            "method", lit("rows")
        )
        result = result.unionByName(
            split_by_rows(short_period_df, [date_column, "pool_address"], ["period"])
        )
    return result
