"""Near-duplicate detection using MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each bucket member gets an edge to the bucket's minimum node, its center. A bucket of n nodes
   yields n - 1 edges, and all edges to one center form a star.
3. Each star is verified on the full shingle sets. A star that fits in one block is fully resolved,
   including links between its leaves. Larger stars are split into blocks, with the center
   replicated to each.
4. If a large star still spans several components, members that share too few shingles with other
   components to be linked are pruned. The remaining outsiders (members outside the star's main
   component) are compared with the other members, one pair of blocks at a time.

No task holds more than two blocks, and every link between two members of a bucket is reflected in
the resulting components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from poolflow.llm.components import Components, get_unresolved_members
from poolflow.llm.documents import (
    Annotated,
    doc_key,
    text_or_empty,
    deduplicate_documents,
)
from poolflow.llm.lookup import Lookup
from poolflow.llm.minhash import (
    MinHashConfig,
    compute_band_keys,
    merge_labels,
    compute_shingle_sets,
)
from poolflow.llm.workers import apply_text_udf, build_struct_array
from poolflow.operators.joins import skew_aware_join
from poolflow.sources.scratch import materialize

BLOCK_SHINGLES = 400_000
# Fixed overhead per member, measured in shingles. This also bounds the number of members per block.
MEMBER_SHINGLES = 100

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, fingerprint: binary, buckets: array<bigint>>"
)
LINK_TYPE = pa.struct({"source": pa.int64(), "target": pa.int64()})


def _compute_sketches(texts: pa.Array, rule: MinHashConfig) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
    return build_struct_array(
        n_shingles=[len(shingles) for shingles in shingle_sets],
        fingerprint=[xxh3_128_digest(shingles) for shingles in shingle_sets],
        buckets=list(compute_band_keys(shingle_sets, rule)),
    )


def _compute_shingles(texts: pa.Array, rule: MinHashConfig) -> list[np.ndarray]:
    return [
        shingles.view(np.int64)
        for shingles in compute_shingle_sets(texts, rule.shingle_words)
    ]


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, along with its first document."""
    first_doc = F.min(struct("doc_key", "doc_id", "n_shingles", "buckets")).alias(
        "first"
    )
    shingle_sets = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(first_doc)
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(shingle_sets.select(node_id, "fingerprint", "first.*"))


def _build_star_edges(shingle_sets: DataFrame) -> DataFrame:
    """Return the distinct (`node`, `centre`) edges, including a self-loop for each center."""
    members = shingle_sets.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    centers = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("n")
    )
    edges = Lookup.write(centers.filter("n > 1").drop("n"), row_bytes=16).join(
        members, "bucket"
    )
    return materialize(edges.drop("bucket").distinct())


def _get_member_texts(
    members: DataFrame, shingle_sets: DataFrame, docs: DataFrame
) -> DataFrame:
    nodes = shingle_sets.join(members.select("node").distinct(), "node", "left_semi")
    node_lookup = Lookup.write(nodes.select("doc_key", "node"), row_bytes=48)
    texts = docs.select(doc_key(), text_or_empty().alias("text"))
    return materialize(node_lookup.join(texts, "doc_key").select("node", "text"))


def _find_links_within_tasks(
    tasks: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return verified links between components within each `task` of one or two blocks."""

    def find_spanning_links(members: pa.StructArray) -> pa.Array:
        labels = members.field("component").to_numpy()
        merged = merge_labels(
            compute_shingle_sets(members.field("text"), rule.shingle_words),
            labels,
            rule,
        )
        return build_struct_array(source=labels, target=merged).filter(labels != merged)

    @arrow_udf("array<struct<source: bigint, target: bigint>>")
    def find_links(groups: pa.Array) -> pa.Array:
        group_links = [find_spanning_links(group.values) for group in groups]
        offsets = np.cumsum([0, *map(len, group_links)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.chunked_array(group_links, LINK_TYPE).combine_chunks()
        )

    members = sort_array(collect_list(struct("component", "text"))).alias("members")
    members_by_task = (
        skew_aware_join(tasks, texts, ["node"]).groupBy("centre", "task").agg(members)
    )
    return members_by_task.select(inline(find_links("members")))


def _block_count(block_shingles: int, condition: Column | None = None) -> Column:
    weight = col("n_shingles") + MEMBER_SHINGLES
    weight = weight if condition is None else when(condition, weight).otherwise(0)
    return ceil(F.sum(weight) / block_shingles)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("centre", "node"), num_blocks)


def _assign_center_tasks(members: DataFrame, large_stars: Lookup) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    task_ids = when(col("node") == col("centre"), sequence(lit(0), num_blocks - 1))
    task_ids = task_ids.otherwise(array(_assign_block(num_blocks)))
    return large_stars.join(members, "centre", "left").withColumn(
        "task", explode(task_ids)
    )


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components for a link to be possible."""
    shingle_array = apply_text_udf(
        texts.sparkSession, partial(_compute_shingles, rule=rule), "array<bigint>"
    )
    nodes = (
        members.select("node", "component", "n_shingles").distinct().join(texts, "node")
    )
    shingles = materialize(
        nodes.withColumn("shingle", explode(shingle_array)).drop("text")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    shared_counts = (
        skew_aware_join(shingles, shared_shingles, ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
    )
    candidates = shared_counts.filter(
        100 * col("count") >= rule.percent * col("n_shingles")
    )
    return members.join(candidates, "node", "left_semi")


def _assign_block_pair_tasks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to tasks that pair each outsider block with every block of the same star."""
    is_outsider = col("is_outsider")
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    block_counts = members.groupBy("centre").agg(
        _block_count(block_shingles, is_outsider).alias("outer"),
        _block_count(block_shingles, ~is_outsider).alias("inner"),
    )
    block_id = when(is_outsider, _assign_block(outer_blocks)).otherwise(
        outer_blocks + _assign_block(inner_blocks)
    )
    partner_ids = sequence(
        lit(0),
        when(is_outsider, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
    )
    return (
        skew_aware_join(members, block_counts.filter(outer_blocks > 0), ["centre"])
        .withColumn("partner", explode(partner_ids))
        .withColumn("task", sort_array(array(block_id, "partner")))
    )


def _find_duplicate_components(
    docs: DataFrame, shingle_sets: DataFrame, rule: MinHashConfig, block_shingles: int
) -> Components:
    members = _build_star_edges(shingle_sets)
    texts = _get_member_texts(members, shingle_sets, docs)
    block_counts = members.groupBy("centre").agg(
        _block_count(block_shingles).alias("blocks")
    )
    large_stars = Lookup.write(block_counts.filter("blocks > 1"))

    tasks = Components().label(_assign_center_tasks(members, large_stars))
    components = Components().joined_by(_find_links_within_tasks(tasks, texts, rule))
    if not large_stars.row_count:
        return components

    large_star_members = components.label(
        large_stars.join(members, "centre", "left_semi")
    )
    unresolved = Lookup.write(get_unresolved_members(large_star_members, "centre"))
    if not unresolved.row_count:
        return components
    tasks = _assign_block_pair_tasks(
        materialize(_filter_link_candidates(unresolved.rows, texts, rule)),
        block_shingles,
    )
    return components.joined_by(_find_links_within_tasks(tasks, texts, rule))


def _select_representatives(
    docs: DataFrame, rule: MinHashConfig, block_shingles: int
) -> DataFrame:
    sketch = apply_text_udf(
        docs.sparkSession, partial(_compute_sketches, rule=rule), SKETCH_SCHEMA
    )
    sketches = materialize(docs.select("doc_id", doc_key(), inline(array(sketch))))
    shingle_sets = _distinct_sets(sketches)

    labeled = _find_duplicate_components(
        docs, shingle_sets, rule, block_shingles
    ).label(shingle_sets)
    first_doc = F.min(struct("doc_key", "doc_id")).alias("first")
    with_first_doc = skew_aware_join(
        labeled, labeled.groupBy("component").agg(first_doc), ["component"]
    )
    first_doc_by_fingerprint = with_first_doc.select("fingerprint", "first")
    joined = skew_aware_join(
        sketches, first_doc_by_fingerprint, ["fingerprint"], "left"
    )
    representative = coalesce("first", struct("doc_key", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["doc_key"] == col("doc_key")).alias("kept"),
        "doc_key",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, its component's minimum ID and a `kept` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle. A text that is null or has no words yields none and is never linked. Rows
    with the same ID and text count as one document. Null IDs sort last, and a hash breaks ties
    between different texts with the same ID, so exactly one document per group is kept.
    `block_shingles` controls memory use per task and does not affect the result.
    """
    return _select_representatives(
        deduplicate_documents(docs), rule, block_shingles
    ).drop("doc_key")


def drop_near_duplicates(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as `kept`."""
    docs = deduplicate_documents(docs)
    duplicate_keys = (
        _select_representatives(docs, rule, block_shingles)
        .filter("NOT kept")
        .select("doc_key")
    )
    annotated = Annotated.by_lookup(docs, Lookup.write(duplicate_keys, row_bytes=80))
    return annotated.keep(annotated["doc_key"].isNull())
