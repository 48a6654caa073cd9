"""Hash-partition rows evenly into buckets that each fit in a single task's memory."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from poolflow.llm.lookup import Lookup
from poolflow.session import get_shuffle_partitions
from poolflow.sources.scratch import materialize, materialize_with_metrics

BUCKET_BYTES = 16 * 2**20
BUCKETS_PER_TASK = 32
# Fixed per-row overhead, so that a bucket of empty texts is also bounded in size.
ROW_BYTES = 512


class BucketedRows(NamedTuple):
    """Rows with their bucket assignments.

    `rows` has each input `row` as a struct, its pseudorandom hash (`draw`) and its `bucket`.
    `counts` has the `row_count` of each non-empty `bucket`.
    """

    rows: DataFrame
    counts: DataFrame
    buckets: int

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Group rows by `bucket`, assigning buckets to tasks round-robin to avoid hash skew."""
        num_tasks = max(
            get_shuffle_partitions(df.sparkSession), self.buckets // BUCKETS_PER_TASK
        )
        return df.repartitionById(min(num_tasks, self.buckets), "bucket").groupBy(
            "bucket"
        )


def assign_buckets(
    docs: DataFrame, content: Column, bucket_bytes: int, seed: int
) -> BucketedRows:
    """Assign each row to a bucket using a seeded hash of its ID and `content`.

    The bucket count is derived from the measured data size. The result depends only on the rows and
    the seed, unless a row's duplicates would fill more than half a bucket. Those duplicates are
    salted by physical position and hashed individually.
    """
    hashed = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id", content).alias("draw"),
        (octet_length(content).cast("long") + ROW_BYTES).alias("size"),
    )
    aggs = count("*").alias("row_count"), F.sum("size").alias("size")
    is_hot_key = (col("row_count") > 1) & (col("size") > bucket_bytes / 2)
    key_stats, metrics = materialize_with_metrics(
        hashed.groupBy("draw").agg(*aggs),
        size=F.sum("size"),
        heavy=count_if(is_hot_key),
    )

    if metrics["heavy"]:
        hot_keys = Lookup.write(key_stats.filter(is_hot_key).select("draw"))
        salted_key = xxhash64("draw", monotonically_increasing_id())
        salted = materialize(
            hot_keys.join(hashed, "draw", "left_semi").withColumn("draw", salted_key)
        )
        hashed = hot_keys.join(hashed, "draw", "left_anti").unionByName(salted)
        key_stats = key_stats.filter(~is_hot_key).unionByName(
            salted.groupBy("draw").agg(*aggs)
        )

    num_buckets = max(math.ceil((metrics["size"] or 0) / bucket_bytes), 1)
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")
    counts = key_stats.groupBy(bucket).agg(F.sum("row_count").alias("row_count"))
    return BucketedRows(hashed.select(bucket, "draw", "row"), counts, num_buckets)
