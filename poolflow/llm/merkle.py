"""Build a Merkle tree over a dataset, with an inclusion proof for every row.

The tree is partitioned into superblocks: subtrees of a few levels that each fit in one task. Their
roots form the next tier, which is partitioned the same way, so a few small jobs reach the root.

In the top-down pass, each superblock's nodes are cogrouped with one row holding its outer nodes:
the siblings on the path from the superblock's root to the tree's root. A single function then
rebuilds the subtree, concatenates each node's inner and outer siblings and, for leaves, folds the
proof. Leaves are therefore shuffled twice regardless of tree height, and no upper node is ever
joined to all of its descendant leaves.

A proof has one step per level, from the leaf up. Each step concatenates the hex digests of a
sibling group, with `*` as a placeholder for the node being proved.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    forall,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    replace,
    sha2,
    struct,
    when,
)

from poolflow.errors import InvalidInputError
from poolflow.functions.numbers import integer_divide
from poolflow.llm.lookup import Lookup
from poolflow.llm.workers import prepare_workers
from poolflow.operators.joins import skew_aware_join
from poolflow.operators.ordering import with_position
from poolflow.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"

# `index` is a node's position among the `width` nodes on its level of `tree`. `below` identifies
# the superblock rooted at that node.
SUPERBLOCK_ROOTS_SCHEMA = (
    "tree bigint, index bigint, width bigint, node string, below string"
)
OUTER_NODES_SCHEMA = "superblock string, proof array<string>, subroot string"
PROVED_LEAVES_SCHEMA = (
    "id string, leaf string, subroot string, proof array<string>, folded_root string"
)


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to `fan_out` children per node and `superblock_levels` levels per superblock.

    Only `fan_out` affects the result. `superblock_levels` bounds memory use per task.
    """

    fan_out: int = 8
    superblock_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.superblock_levels < 1:
            raise InvalidInputError(
                f"need runs of two nodes or more, and a level or more: {self}"
            )

    @property
    def span(self) -> int:
        """The maximum number of nodes on a superblock's bottom level."""
        return self.fan_out**self.superblock_levels

    def levels(self, nodes: list[str], width: int) -> list[list[str]]:
        """Build a superblock's levels bottom-up. `width` is the tree's width at the `nodes` level."""
        levels, fan_out = [nodes], self.fan_out
        while (
            len(levels) <= self.superblock_levels
            and fan_out ** (len(levels) - 1) < width
        ):
            sibling_groups = (
                levels[-1][start : start + fan_out]
                for start in range(0, len(levels[-1]), fan_out)
            )
            levels.append([_hash("".join(siblings)) for siblings in sibling_groups])
        return levels

    def proofs(
        self, levels: list[list[str]], outer_proof: Sequence[str]
    ) -> list[list[str]]:
        """Build a proof for each bottom node of a superblock, given the proof of its root."""
        proofs = [list(outer_proof)]
        for nodes in reversed(levels[:-1]):
            proofs = [
                [self._step(nodes, index), *proofs[index // self.fan_out]]
                for index in range(len(nodes))
            ]
        return proofs

    def _step(self, nodes: list[str], index: int) -> str:
        start = index - index % self.fan_out
        return "".join(
            [
                *nodes[start:index],
                PROOF_PLACEHOLDER,
                *nodes[index + 1 : start + self.fan_out],
            ]
        )


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold(leaf: str, proof: Sequence[str]) -> str:
    return reduce(
        lambda node, step: _hash(step.replace(PROOF_PLACEHOLDER, node)), proof, leaf
    )


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<UTF-8 length>:<text>`, or `-` if null."""

    def encode_field(text: Column) -> Column:
        length_prefixed = concat(octet_length(text).cast("string"), lit(":"), text)
        return coalesce(length_prefixed, lit("-"))

    return sha2(
        concat(*(encode_field(col(name).cast("string")) for name in fields)), 256
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(replace(step, lit(PROOF_PLACEHOLDER), node), 256),
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling hashes, from the leaf up and from left to right."""
    return replace(array_join(proof, ""), lit(PROOF_PLACEHOLDER))


def _assign_superblocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    block_index = integer_divide(col("index"), shape.span)
    return nodes.withColumn("superblock", concat_ws("/", "tree", block_index))


def _build_tiers(nodes: DataFrame, width: int, shape: TreeShape) -> list[DataFrame]:
    """Build tiers bottom-up, from at most `width` nodes per tree to a single root per tree."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        first = block.iloc[0]
        root_hash = shape.levels(block["node"].tolist(), first["width"])[-1][0]
        position = (
            first["tree"],
            first["index"] // shape.span,
            -(-first["width"] // shape.span),
        )
        return pd.DataFrame([(*position, root_hash, first["superblock"])])

    tiers = [_assign_superblocks(nodes, shape)]
    while len(tiers) == 1 or width > 1:
        blocks = tiers[-1].select("superblock", "tree", "index", "width", "node")
        roots = materialize(
            blocks.groupBy("superblock").applyInPandas(
                compute_block_root, SUPERBLOCK_ROOTS_SCHEMA
            )
        )
        tiers.append(_assign_superblocks(roots, shape))
        width = math.ceil(width / shape.span)
    return tiers


def _propagate_proofs(
    nodes: DataFrame, outer_proofs: DataFrame, shape: TreeShape, are_leaves: bool
) -> DataFrame:
    """Return a tier's proofs as outer nodes for the tier below, or as leaf rows if `are_leaves`."""

    def build_block_proofs(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        parent = parent.iloc[0]
        levels = shape.levels(block["node"].tolist(), block["width"].iloc[0])
        proofs = pd.Series(shape.proofs(levels, parent["proof"]), block.index, object)
        proof_columns = {
            "proof": proofs,
            "subroot": block.get("subroot", parent["subroot"]),
        }
        if not are_leaves:
            return pd.DataFrame({"superblock": block["below"], **proof_columns})
        folded_roots = list(map(_fold, block["presented"], proofs))
        return pd.DataFrame(
            {"id": block["id"], "leaf": block["node"], **proof_columns}
        ).assign(folded_root=folded_roots)

    cogrouped = nodes.groupBy("superblock").cogroup(outer_proofs.groupBy("superblock"))
    return cogrouped.applyInPandas(
        build_block_proofs, PROVED_LEAVES_SCHEMA if are_leaves else OUTER_NODES_SCHEMA
    )


def _index_leaves(leaves: DataFrame) -> tuple[DataFrame, Lookup]:
    """Index the leaves within their group's tree, and return them with a lookup of the trees."""
    # Add a unique tie-breaker so that duplicate rows need not all land in one range partition.
    with_row_ids = materialize(leaves.withColumn("copy", monotonically_increasing_id()))
    ordered = materialize(with_position(with_row_ids, ["group", "id", "node", "copy"]))
    groups = ordered.groupBy("group").agg(F.min("position"), count("*"))
    indexed_groups = with_position(
        materialize(groups.toDF("group", "first", "width")), ["first"]
    )
    tree_id = (col("position") - 1).alias("tree")
    row_bytes = 64 + coalesce(octet_length("group.name"), lit(0))
    trees = Lookup.write(
        indexed_groups.select("group", "first", "width", tree_id), row_bytes
    )
    nodes = trees.join(ordered, "group").withColumn(
        "index", col("position") - col("first")
    )
    # Cast IDs to string so that pandas does not coerce them to float when the column has nulls.
    columns = col("id").cast("string"), "presented", "tree", "index", "width", "node"
    return nodes.select(*columns), trees


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    copies: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return `doc_id`, `leaf`, `subroot`, `root`, `proof` and a `verified` flag for each row.

    A leaf is the `leaf_hash` of `fields`, which distinguishes null from empty and supports texts of
    any length. Each group's leaves are sorted by `doc_id`. Every sibling group is hashed into a
    parent, even a trailing group of one, until only the subroot remains. The subroots are combined
    into the root the same way, in byte order of their group keys. Nulls sort first in both orders.
    Leaves with the same ID are ordered by hash, and each duplicate row gets its own leaf.

    `copies` maps fields to columns holding another copy of them, such as from a mirror.
    `folded_root` is the root computed from that copy's leaf and the proof, and a row is verified if
    it equals `root`. Without `copies`, this validates the proofs themselves.
    """
    spark, copies = docs.sparkSession, copies or {}
    prepare_workers(spark)
    field_matches = [
        col(name).eqNullSafe(col(copy_name)) for name, copy_name in copies.items()
    ]
    has_mismatch = ~reduce(
        lambda acc, condition: acc & condition, field_matches, lit(True)
    )
    copy_hash = when(
        has_mismatch, leaf_hash([copies.get(name, name) for name in fields])
    )
    hashed = docs.select(
        struct(col(group_by).cast("string").alias("name")).alias("group"),
        col("doc_id").alias("id"),
        leaf_hash(fields).alias("node"),
        copy_hash.alias("presented"),
    )
    leaves, trees = _index_leaves(hashed)
    leaves = leaves.withColumn("presented", coalesce("presented", "node"))

    max_width = trees.rows.agg(F.max("width")).collect()[0][0] or 0
    leaf_tier, *lower_tiers, subroots = _build_tiers(leaves, max_width, shape)
    upper_tree_columns = {
        "index": col("tree"),
        "tree": lit(0),
        "width": lit(trees.row_count),
    }
    subroots = subroots.withColumns({**upper_tree_columns, "subroot": col("node")})
    *upper_tiers, root_tier = _build_tiers(subroots, trees.row_count, shape)

    root = next((row.node for row in root_tier.collect()), None)
    outer_proofs = root_tier.select(
        "below", array().cast("array<string>"), lit(None).cast("string")
    )
    outer_proofs = outer_proofs.toDF("superblock", "proof", "subroot")
    for tier in reversed([*lower_tiers, *upper_tiers]):
        outer_proofs = _propagate_proofs(tier, outer_proofs, shape, are_leaves=False)
    return _propagate_proofs(leaf_tier, outer_proofs, shape, are_leaves=True).select(
        col("id").cast(hashed.schema["id"].dataType).alias("doc_id"),
        *(
            "leaf",
            "subroot",
            lit(root).cast("string").alias("root"),
            "proof",
            "folded_root",
        ),
        (col("folded_root") == lit(root)).alias("verified"),
    )


def filter_verified_entries(manifest: DataFrame, root: str | None) -> DataFrame:
    """Return the rows of a stored manifest whose leaf and proof verify against `root`."""
    matches_root = fold_proof(col("leaf"), col("proof")) == root
    is_well_formed = forall("proof", lambda step: regexp_count(step, lit(r"\*")) == 1)
    return manifest.where(is_well_formed & matches_root)


def verify_rows(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Return each row's `doc_id` and whether it is `verified` as part of the dataset with `root`.

    The rows may be any subset of a later copy. Only the root must be trusted, since a manifest leaf
    is used only if its proof verifies against it. No Python runs on the executors.
    """
    verified_leaves = filter_verified_entries(manifest, root).select(
        "leaf", lit(True).alias("proved")
    )
    doc_leaves = docs.select("doc_id", leaf_hash(fields).alias("leaf"))
    joined = skew_aware_join(doc_leaves, verified_leaves.distinct(), ["leaf"], "left")
    return joined.select("doc_id", col("proved").isNotNull().alias("verified"))
