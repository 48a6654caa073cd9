"""Shuffle a corpus into shards using a two-pass external shuffle.

The first pass distributes rows uniformly into buckets that fit in memory. The second shuffles each
bucket with Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random permutation
of the corpus (Rao, 1961; Sandelius, 1962), which is split into shards with equal row counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from poolflow.errors import InvalidInputError
from poolflow.llm.buckets import BUCKET_BYTES, assign_buckets
from poolflow.llm.documents import text_or_empty
from poolflow.llm.workers import prepare_workers
from poolflow.operators.ordering import with_position


def fisher_yates_permutation(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, and some shards are empty if there are fewer rows than
    shards. Duplicate rows and rows with a null id or text are assigned like any other. Existing
    `shard` and `slot` columns are replaced. The order is deterministic for the same rows, `seed` and
    `bucket_bytes`, regardless of input partitioning; see `assign_buckets` for the one exception.
    A text longer than `bucket_bytes` just increases the size of its bucket.
    """
    if num_shards < 1:
        raise InvalidInputError("there must be at least one shard")
    prepare_workers(docs.sparkSession)
    bucketed = assign_buckets(
        docs.drop("shard", "slot"), text_or_empty(), bucket_bytes, seed
    )
    end_offsets_df = with_position(bucketed.counts, ["bucket"], weight="row_count")

    def shuffle_bucket(bucket: pa.Table, end_offset: pa.Table) -> pa.Table:
        (bucket_info,) = end_offset.to_pylist()
        rng = np.random.default_rng([seed % 2**64, bucket_info["bucket"]])
        # Input order is nondeterministic. Sort first so that task retries produce the same order.
        row_indices = pc.sort_indices(bucket["draw"]).take(
            fisher_yates_permutation(len(bucket), rng)
        )
        positions = np.arange(
            bucket_info["position"] - len(bucket), bucket_info["position"]
        )
        shard_starts = np.array(
            [
                -(-shard * bucket_info["group_size"] // num_shards)
                for shard in range(num_shards)
            ]
        )
        shard_ids = (np.searchsorted(shard_starts, positions, side="right") - 1).astype(
            np.int32
        )
        slots = positions - shard_starts[shard_ids]
        return pa.table(
            {"row": bucket["row"].take(row_indices), "shard": shard_ids, "slot": slots}
        )

    schema = (
        bucketed.rows.select("row").schema.add("shard", "integer").add("slot", "long")
    )
    cogrouped = bucketed.by_bucket(bucketed.rows).cogroup(
        bucketed.by_bucket(end_offsets_df)
    )
    return cogrouped.applyInArrow(shuffle_bucket, schema).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory as Parquet, and read it back.

    Each shard is a `shard=<number>` partition directory. Multiple tasks write to it, each producing
    a file sorted by slot.
    """
    shuffled_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sorted_df = shuffled_df.sortWithinPartitions(col("shard"), col("slot"))
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(output_dir)
