"""Find similarity edges between lines that share a bucket but are not yet connected.

Two lines may share many buckets, and are compared only in the largest one. Members of a bucket
therefore need no comparison if they are in the same component or have the same largest bucket
elsewhere. Every missing edge has an endpoint outside the largest such group (an "outsider"). Each
outsider is joined with an array of the members and compared against it, so text is shuffled per
bucket rather than per pair, and only edges are emitted. Large buckets are split into blocks, and
each pair of blocks (a "tile") is joined separately to spread the work across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from poolflow.llm.lookup import Lookup
from poolflow.operators.joins import skew_aware_join
from poolflow.session import get_shuffle_partitions
from poolflow.sources.scratch import materialize

BLOCK_LINES = 256


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, listing each line's larger buckets in `fuller`."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), is_mixed)
        .filter("is_mixed")
    )
    largest_first = sort_array(collect_list(struct("size", "bucket")), asc=False)[
        "bucket"
    ]
    by_line = skew_aware_join(members, mixed, ["bucket"]).groupBy("node", "component")
    bucket_lists = materialize(by_line.agg(largest_first.alias("all")))
    exploded = bucket_lists.select("*", posexplode("all").alias("place", "bucket"))
    return exploded.withColumn("fuller", F.slice("all", 1, col("place"))).drop(
        "all", "place"
    )


def _flag_outsiders(members: DataFrame) -> DataFrame:
    """Keep members of buckets that still need comparisons and add an `is_outsider` flag.

    `outsiders` and `everyone` hold the bucket's block counts for its outsiders and for all members.
    """
    keys = array("component", get("fuller", 0))
    groups = members.select("bucket", posexplode(keys).alias("kind", "set")).dropna(
        subset="set"
    )
    sizes = groups.groupBy("bucket", "kind", "set").count()
    largest = F.max(struct("count", "kind", "set"))
    member_count = F.sum(when(col("kind") == 0, col("count")))
    counts = {"outsiders": member_count - largest["count"], "everyone": member_count}
    blocks = (ceil(count / BLOCK_LINES).alias(name) for name, count in counts.items())
    pending = (
        sizes.groupBy("bucket")
        .agg(largest.alias("largest"), *blocks)
        .filter("outsiders > 0")
    )

    in_largest = keys[col("largest.kind")].eqNullSafe(col("largest.set"))
    flagged = skew_aware_join(members, pending, ["bucket"]).withColumn(
        "is_outsider", ~in_largest
    )
    return flagged.drop("largest")


def _replicate_to_tiles(
    members: DataFrame, hash_col: str, fanout_col: str
) -> DataFrame:
    """Hash each member into a `hash_col` block and replicate it for every `fanout_col` block."""
    block_ids = explode(sequence(lit(0), col(fanout_col) - 1))
    tiled = members.withColumns(
        {hash_col: pmod(xxhash64("node"), hash_col), fanout_col: block_ids}
    )
    tiled = tiled.withColumn("tile", xxhash64("bucket", "outsiders", "everyone"))
    # A tile's cost is not proportional to its byte size, so small partitions must not be coalesced.
    return tiled.repartition(get_shuffle_partitions(members.sparkSession), "tile")


def find_missing_links(
    members: DataFrame,
    lines: DataFrame,
    are_similar: Callable[[Column, Column], Column],
    extract_features: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return edges between components that have similar lines in the same bucket.

    Edges point from the higher component ID (`source`) to the lower (`target`). `members` has one
    row per `node` and `bucket`, with its `component`. `lines` has every node's `wording`. Both must
    be materialized. `are_similar` receives the `extract_features` output for two lines, which is
    computed once per line rather than once per pair.
    """
    unresolved = materialize(_flag_outsiders(_filter_mixed_buckets(members)))
    node_lookup = Lookup.write(unresolved.select("node").distinct(), row_bytes=8)
    texts = node_lookup.join(lines.select("node", "wording"), "node", "left_semi")
    features = materialize(
        texts.select("node", extract_features(col("wording")).alias("line"))
    )
    enriched = skew_aware_join(unresolved, features, ["node"])
    outsiders = _replicate_to_tiles(
        enriched.filter("is_outsider"), "outsiders", "everyone"
    )
    block = collect_list(struct("component", "is_outsider", "fuller", "line")).alias(
        "block"
    )
    blocks = (
        _replicate_to_tiles(enriched, "everyone", "outsiders")
        .groupBy("tile")
        .agg(block)
    )

    def is_link(other: Column) -> Column:
        left = col("component")
        right = other["component"]
        is_cross_component = when(other["is_outsider"], left < right).otherwise(
            left != right
        )
        is_candidate = is_cross_component & ~arrays_overlap("fuller", other["fuller"])
        return when(is_candidate, are_similar(col("line"), other["line"])).otherwise(
            False
        )

    linked = explode(F.filter("block", is_link)["component"])
    links = outsiders.join(blocks.hint("merge"), "tile").withColumn("linked", linked)
    endpoints = "component", "linked"
    return links.select(
        greatest(*endpoints).alias("source"), least(*endpoints).alias("target")
    )
