"""Audit a copy of a dataset against its Merkle root and report any differences.

An inclusion proof shows that a row belongs to the dataset, but not that no row is missing. That
requires a complete manifest, which the proofs can also establish: each encodes the path from the
root to its leaf and the child count of every node on that path. No Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    get,
    greatest,
    instr,
    length,
    lit,
    max_by,
    posexplode,
    reverse,
    size,
    transform,
    when,
)

from poolflow.errors import InvalidInputError
from poolflow.llm.merkle import (
    DOCUMENT_FIELDS,
    PROOF_PLACEHOLDER,
    leaf_hash,
    filter_verified_entries,
)
from poolflow.sources.scratch import materialize

DIGEST_CHARS = 64


def _get_leaf_paths(manifest: DataFrame, root: str | None) -> DataFrame:
    """Return each verified leaf with its path from the root (`way`) and child counts (`widths`)."""
    steps = reverse("proof")
    path = transform(steps, lambda step: instr(step, PROOF_PLACEHOLDER))
    widths = transform(steps, lambda step: ceil(length(step) / DIGEST_CHARS))
    columns = "doc_id", "leaf", path.alias("way"), widths.alias("widths")
    return filter_verified_entries(manifest, root).select(*columns)


def _covers_all_nodes(leaves: DataFrame) -> bool:
    steps = leaves.select("way", "widths", posexplode("way").alias("depth", "child"))
    parent = F.slice("way", 1, col("depth")).alias("parent")
    child_counts = steps.groupBy(parent).agg(
        size(collect_set("child")).alias("reached"),
        F.max(get("widths", "depth")).alias("width"),
    )
    return not leaves.isEmpty() and child_counts.filter("reached < width").isEmpty()


def audit_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Return each `doc_id` that differs from the dataset, with `missing_rows` and `surplus_rows`.

    The `finding` is 'altered' if the ID has both missing and surplus rows, and 'missing' if it has
    only missing rows. With only surplus rows, it is 'added' if any of them is absent from the
    dataset and 'repeated' otherwise. The result is empty if and only if the copy has the same rows
    with the same counts, in any order. Null and empty texts are distinct, and rows with a null ID
    are reported together. The root of an empty dataset is None.

    Only the root must be trusted: a manifest missing any leaf is rejected, and duplicate or
    unverifiable entries are ignored. IDs of missing rows come from the manifest unverified.
    """
    leaves = materialize(_get_leaf_paths(manifest, root))
    if root is not None and not _covers_all_nodes(leaves):
        raise InvalidInputError(f"the manifest doesn't prove all the leaves of {root}")

    distinct_leaves = leaves.groupBy("way", "leaf").agg(F.min("doc_id").alias("doc_id"))
    expected_rows = distinct_leaves.select(
        "doc_id", "leaf", lit(False).alias("in_copy")
    )
    all_rows = expected_rows.union(docs.select("doc_id", leaf_hash(fields), lit(True)))
    leaf_counts = all_rows.groupBy("leaf").agg(
        max_by("doc_id", "in_copy").alias("doc_id"),
        count_if(~col("in_copy")).alias("listed"),
        count_if("in_copy").alias("found"),
    )

    count_diff = col("found") - col("listed")
    zero = lit(0)
    missing = F.sum(greatest(-count_diff, zero))
    surplus = F.sum(greatest(count_diff, zero))
    finding = (
        when(surplus == 0, "missing")
        .when(missing > 0, "altered")
        .when(F.min("listed") == 0, "added")
        .otherwise("repeated")
    )
    columns = (
        finding.alias("finding"),
        missing.alias("missing_rows"),
        surplus.alias("surplus_rows"),
    )
    return leaf_counts.filter(count_diff != 0).groupBy("doc_id").agg(*columns)
