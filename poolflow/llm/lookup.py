"""Materialized lookup tables for joins with larger tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from poolflow.operators.joins import ROW_OVERHEAD_BYTES, Dimension
from poolflow.sources.scratch import materialize_with_metrics

# Lower than the limit for the chain's tables, because Python workers share executor memory here.
BROADCAST_LIMIT_BYTES = 48 * 2**20


@dataclass(frozen=True)
class Lookup(Dimension):
    """A table in shared scratch storage, broadcast in joins only if its measured size is small."""

    row_count: int

    @classmethod
    def write(cls, rows: DataFrame, row_bytes: Column | int = 32) -> "Lookup":
        """Materialize `rows` as a lookup table. `row_bytes` is the payload size of each row."""
        total_bytes = F.sum(lit(row_bytes).cast("long") + ROW_OVERHEAD_BYTES)
        materialized_df, metrics = materialize_with_metrics(
            rows, count=count("*"), size=total_bytes
        )
        return cls(
            materialized_df,
            (metrics["size"] or 0) <= BROADCAST_LIMIT_BYTES,
            metrics["count"],
        )
