"""SimHash candidate bucketing by the pigeonhole principle (Manku et al., 2007), without UDFs.

Each hash has many bucket keys, nearly all of them unique to it. Counting one row per key would
shuffle them all. Instead, each hash is replicated once per route, a subset of blocks common to
several of its keys. Hashes that share a key land in the same cell (hash partition) of that route,
where sorting a short array reveals the duplicate keys. Cell sizes are checked before collecting,
and oversized cells fall back to counting one row per key.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from poolflow.llm.lookup import Lookup
from poolflow.llm.simhash import SIMHASH_BITS, bind_once
from poolflow.sources.scratch import materialize

# Target mean number of hashes per cell, and the maximum collected into a single array.
CELL_HASHES, LIST_LIMIT = 2**13, 2**15


def _list_block_combinations(blocks: int, max_distance: int) -> list[tuple[int, ...]]:
    return list(combinations(range(blocks), blocks - max_distance))


def _build_mask(block_ids: Sequence[int], blocks: int) -> int:
    return sum(1 << bit for bit in range(SIMHASH_BITS) if bit % blocks in block_ids)


def build_block_masks(blocks: int, max_distance: int) -> list[int]:
    """Return a bitmask for each combination of `blocks - max_distance` blocks.

    Hashes within that Hamming distance are equal under at least one mask.
    """
    return [
        _build_mask(block_ids, blocks)
        for block_ids in _list_block_combinations(blocks, max_distance)
    ]


def group_masks_by_route(blocks: int, max_distance: int) -> dict[int, list[int]]:
    """Group the masks from `build_block_masks` by route, a shorter mask that they all contain.

    At least half of a key's block indices have the same parity. Its route consists of the first
    of those blocks, up to half the key's block count (rounded up).
    """
    masks_by_route = defaultdict(list)
    for block_ids in _list_block_combinations(blocks, max_distance):
        same_parity = max(
            (
                [block for block in block_ids if block % 2 == parity]
                for parity in (0, 1)
            ),
            key=len,
        )
        masks_by_route[
            _build_mask(same_parity[: (len(block_ids) + 1) // 2], blocks)
        ].append(_build_mask(block_ids, blocks))
    return dict(masks_by_route)


def _to_long_array(values: Sequence[int]) -> Column:
    return array([lit(value).cast("long") for value in values])


def _bucket_key(mask_col: str) -> Column:
    return xxhash64(mask_col, col("simhash").bitwiseAND(col(mask_col)))


def _find_shared_buckets_by_sort(routed_df: DataFrame, masks: Column) -> DataFrame:
    # Repartition first: map-side collect_list saves nothing and would make every task sort its rows.
    cells_df = (
        routed_df.repartition("cell")
        .groupBy("cell")
        .agg(collect_list("simhash").alias("all"))
    )

    def find_duplicates(keys: Column) -> Column:
        return array_distinct(F.filter(keys, lambda key, i: key == get(keys, i + 1)))

    sorted_keys = sort_array(
        transform("all", lambda simhash: simhash.bitwiseAND(col("mask")))
    )
    keys_df = cells_df.withColumn("mask", explode(masks))
    keys_df = keys_df.select(
        "mask", explode(bind_once(sorted_keys, find_duplicates)).alias("simhash")
    )
    return keys_df.select(_bucket_key("mask").alias("bucket"))


def _find_shared_buckets_by_count(routed_df: DataFrame, masks: Column) -> DataFrame:
    keys_df = routed_df.withColumn("mask", explode(masks)).select(
        _bucket_key("mask").alias("bucket")
    )
    return keys_df.groupBy("bucket").count().filter("count > 1").select("bucket")


def _find_shared_buckets(
    rows: DataFrame, masks_by_route: dict[int, list[int]]
) -> DataFrame:
    cells_per_route = 1 + rows.count() // CELL_HASHES
    cell_id = pmod(_bucket_key("part"), lit(cells_per_route)) * len(
        masks_by_route
    ) + col("route")
    routed_df = rows.select(
        "simhash",
        posexplode(_to_long_array(list(masks_by_route))).alias("route", "part"),
    )
    routed_df = routed_df.select("simhash", cell_id.alias("cell"))
    route_idx = (col("cell") % len(masks_by_route)).cast("int")
    masks = array(
        [_to_long_array(route_masks) for route_masks in masks_by_route.values()]
    )[route_idx]

    cell_sizes_df = routed_df.groupBy("cell").count()
    oversized_cells = Lookup.write(
        cell_sizes_df.filter(col("count") > LIST_LIMIT).select("cell"), row_bytes=8
    )
    if not oversized_cells.row_count:
        return _find_shared_buckets_by_sort(routed_df, masks)
    buckets_df = _find_shared_buckets_by_sort(
        oversized_cells.join(routed_df, "cell", "left_anti"), masks
    )
    return buckets_df.union(
        _find_shared_buckets_by_count(
            oversized_cells.join(routed_df, "cell", "left_semi"), masks
        )
    )


def assign_candidate_buckets(
    rows: DataFrame, blocks: int, max_distance: int
) -> DataFrame:
    """Return each row once per `mask` and `bucket` in which its `simhash` collides with another.

    `rows` should already be materialized.
    """
    shared_buckets = Lookup.write(
        _find_shared_buckets(rows, group_masks_by_route(blocks, max_distance)),
        row_bytes=8,
    )
    keyed_df = rows.withColumn(
        "mask", explode(_to_long_array(build_block_masks(blocks, max_distance)))
    )
    keyed_df = keyed_df.withColumn("bucket", _bucket_key("mask"))
    return materialize(shared_buckets.join(keyed_df, "bucket", "left_semi"))
