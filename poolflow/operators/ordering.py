"""Row numbering, ranking and forward filling for data too large to sort in one task.

An unpartitioned window, or one with a very large partition, sorts all its rows in a single task.
These operators range-partition the data into similarly sized partitions instead. Each partition
is processed independently, and one summary row per partition supplies the offset or last value
from the preceding partitions.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    spark_partition_id,
    struct,
)

from poolflow.operators.joins import skew_aware_join
from poolflow.session import get_shuffle_partitions
from poolflow.sources.scratch import materialize
from poolflow.sources.tables import create_local_df

RANGE_ID_COLUMN = "_range"

SortOrder = Sequence[Column | str]


def _partition_by_range(
    df: DataFrame, order_by: SortOrder, num_partitions: int
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    partitioned = df.repartitionByRange(num_partitions, *order_by)
    return materialize(partitioned.withColumn(RANGE_ID_COLUMN, spark_partition_id()))


def _cumulative_partition_window(
    order_by: SortOrder, group_by: Sequence[str] = ()
) -> WindowSpec:
    window = Window.partitionBy(*group_by, RANGE_ID_COLUMN).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0)


def with_position(
    df: DataFrame,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    The sort order must have no ties. Groups may be very large, but the grouping key must have low
    cardinality, such as days or months. With a `weight` column, each row counts as that many rows
    and its position is the cumulative weight up to and including that row.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = _partition_by_range(df, [*group_by, *order_by], num_partitions)
    segment_key = [*group_by, RANGE_ID_COLUMN]
    row_count = F.sum(col(weight) if weight else lit(1))

    # Safe to collect: the segment count is at most the number of groups plus partitions.
    offsets, group_sizes = [], Counter()
    segment_sizes = partitioned.groupBy(segment_key).agg(row_count).collect()
    for *group, range_id, segment_size in sorted(
        segment_sizes, key=lambda row: row[RANGE_ID_COLUMN]
    ):
        offsets.append((tuple(group), range_id, group_sizes[tuple(group)]))
        group_sizes[tuple(group)] += segment_size
    summary = create_local_df(
        df.sparkSession,
        [
            (*group, range_id, offset, group_sizes[group])
            for group, range_id, offset in offsets
        ],
        f"{partitioned.select(segment_key).schema.toDDL()}, _before bigint, group_size bigint",
    )

    return (
        partitioned.repartitionById(num_partitions, RANGE_ID_COLUMN)
        .withColumn(
            "position", row_count.over(_cumulative_partition_window(order_by, group_by))
        )
        .join(broadcast(summary), segment_key)
        .withColumn("position", col("_before") + col("position"))
        .drop(RANGE_ID_COLUMN, "_before")
    )


def with_mean_rank(
    df: DataFrame, rank_column: str, score_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by `score_column` in descending order, giving ties their average rank.

    Ties are counted first and only distinct scores are sorted, so a very common score does not
    skew the range partitions.
    """
    score_counts = df.groupBy(*group_by, score_column).agg(F.count("*").alias("_tied"))
    positions = with_position(
        score_counts, [desc(score_column)], group_by, weight="_tied"
    )
    mean_rank = col("position") - (col("_tied") - 1) / 2
    ranks = positions.select(*group_by, score_column, mean_rank.alias(rank_column))
    return skew_aware_join(df, ranks, [*group_by, score_column])


def forward_fill(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Fill nulls in `column` with the previous non-null value. The sort order must have no ties."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = _partition_by_range(df, order_by, num_partitions)

    last_value = F.max(struct(*order_by, column)).getField(column)
    last_values = dict(
        partitioned.dropna(subset=column)
        .groupBy(RANGE_ID_COLUMN)
        .agg(last_value)
        .collect()
    )
    fill_values = [None]
    for range_id in range(num_partitions - 1):
        fill_values.append(last_values.get(range_id, fill_values[-1]))
    schema = (
        f"{RANGE_ID_COLUMN} int, _carried {df.schema[column].dataType.simpleString()}"
    )
    summary = create_local_df(df.sparkSession, enumerate(fill_values), schema)

    return (
        partitioned.repartitionById(num_partitions, RANGE_ID_COLUMN)
        .withColumn(
            column,
            last(column, ignorenulls=True).over(_cumulative_partition_window(order_by)),
        )
        .join(broadcast(summary), RANGE_ID_COLUMN)
        .withColumn(column, coalesce(column, "_carried"))
        .drop(RANGE_ID_COLUMN, "_carried")
    )


def get_top_rows(df: DataFrame, count: int, order_by: SortOrder) -> DataFrame:
    """Return the first `count` rows in sort order, with a 1-based row number as `place`.

    Each task keeps only its local top rows, and at most `count` reach the unpartitioned window.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_number.alias("place"), "*")
