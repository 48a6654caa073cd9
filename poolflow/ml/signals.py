"""Features for each pool's baseline activity level and for weekly seasonality.

Activity reverts to a pool-specific mean and dips at weekends. A linear model cannot learn either
effect from a pool index or a date ordinal, so both are derived here, without lookahead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import avg, weekday

LEVEL_WINDOWS = (3, 7, 28)


def one_hot_weekdays(date_column: str) -> dict[str, Column]:
    """Return one indicator column for each day of the week."""
    return {f"weekday_{day}": weekday(date_column) == day for day in range(7)}


def levels(value: Column, window: WindowSpec) -> dict[str, Column]:
    """Return the rolling means and the expanding mean of `value` over a pool's history."""
    rolling_means = {
        f"level_{n}": avg(value).over(window.rowsBetween(1 - n, 0))
        for n in LEVEL_WINDOWS
    }
    return {**rolling_means, "level_so_far": avg(value).over(window)}
