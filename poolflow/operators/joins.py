"""Joins for skewed data, where one pool, token, block or transaction may dominate the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length, xxhash64

BROADCAST_LIMIT_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 32


def get_unused_column_name(*frames: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in the DataFrames."""
    existing_names = {name.lower() for df in frames for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def skew_aware_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join whose hot keys adaptive query execution can split across tasks.

    Spark splits a skewed join only if both sides are shuffled solely for that join and nothing
    downstream relies on its partitioning. An aggregation on the same key before or after the join
    would silently disable this. Adding a hash of the keys as an extra join key, then dropping it,
    keeps both conditions true.
    """
    hash_column = get_unused_column_name(fact_df, lookup_df)
    key_hash = xxhash64(*keys)
    fact_df = fact_df.withColumn(hash_column, key_hash)
    lookup_df = lookup_df.withColumn(hash_column, key_hash)
    return fact_df.join(lookup_df, [hash_column, *keys], how).drop(hash_column)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per key, flagged if it is small enough to broadcast.

    Dimensions grow with the chain, so none is broadcast without a size check. Measuring one costs
    an extra scan but can avoid shuffling the entire fact table.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of_size(cls, rows: DataFrame, row_count: int, value_bytes: int) -> "Dimension":
        """Create a dimension from known upper bounds on its row count and total value bytes."""
        return cls(
            rows, row_count * ROW_OVERHEAD_BYTES + value_bytes <= BROADCAST_LIMIT_BYTES
        )

    @classmethod
    def measure(cls, rows: DataFrame) -> "Dimension":
        """Create a dimension by scanning the rows to estimate their size."""
        row_text = concat_ws(
            "", *(col(column).cast("string") for column in rows.columns)
        )
        row_count, value_bytes = rows.agg(
            F.count("*"), F.sum(octet_length(row_text))
        ).collect()[0]
        return cls.of_size(rows, row_count, value_bytes or 0)

    def join(self, fact_df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join with `fact_df` on the left, broadcasting the dimension if it is small enough."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), key, how)
        return skew_aware_join(fact_df, self.rows, [key], how)
