"""Test Merkle manifests against a reference tree built level by level in Python."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, replace

from poolflow.errors import InvalidInputError
from poolflow.llm.merkle import TreeShape, build_manifest, verify_rows
from poolflow.llm.queries import compute_manifest_digests
from poolflow.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df, generate_text

# Group sizes are near powers of the fan-out, and some keys sort differently in UTF-8 and UTF-16.
DOC_COUNTS_BY_LANG = {
    None: 9,
    "": 1,
    "de": 8,
    "en": 130,
    "es": 64,
    "fr": 65,
    "\uff5e": 2,
    "𝒳": 17,
    "zz": 3,
}
ROWS = [
    (
        7919 * n % 1009 + 2000 * lang_index,
        generate_text(n, 5).title(),
        lang,
        f"site{n % 3}",
        n,
    )
    for lang_index, (lang, doc_count) in enumerate(DOC_COUNTS_BY_LANG.items())
    for n in range(doc_count)
]
ROWS += [(*row, "odd", None, None) for row in EDGE_CASE_ROWS]
ROWS += [
    (2**63 - 1, generate_text(1, 200_000), "odd", "", 0),
    *[(77, "Again", "odd", "a", 5)] * 40,
]


def documents(spark, rows):
    docs_df = create_corpus_df(
        spark, rows, ", lang string, source string, n_chars bigint"
    )
    conflicting_columns = dict.fromkeys(
        ["leaf", "root", "proof", "id", "group", "position"], lit("x")
    )
    return docs_df.withColumns(
        {**conflicting_columns, "mirrored": replace("text", lit("K"), lit("k"))}
    )


def sha256_hex(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            siblings = enumerate(sibling_groups[position // fan_out])
            proof.append(
                "".join(
                    "*" if n == position % fan_out else node for n, node in siblings
                )
            )
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def compute_expected_manifest(rows, fan_out: int = 8):
    def sort_key(row) -> tuple:
        doc_id, _, lang, *_ = row
        nulls_first_key = (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )
        return *nulls_first_key, compute_leaf_hash(*row)

    groups = [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(*row) for row in group], fan_out)
        for group in groups
    ]
    root, group_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for group, (subroot, leaf_proofs), group_proof in zip(
        groups, subtrees, group_proofs, strict=True
    ):
        for (doc_id, text, *metadata), leaf_proof in zip(
            group, leaf_proofs, strict=True
        ):
            node = compute_leaf_hash(doc_id, text and text.replace("K", "k"), *metadata)
            for step in leaf_proof + group_proof:
                node = sha256_hex(step.replace("*", node))
            leaf_hash = compute_leaf_hash(doc_id, text, *metadata)
            yield doc_id, leaf_hash, subroot, root, leaf_proof + group_proof, node, node == root


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(2, 3)])
def test_manifest_matches_reference_and_detects_modified_copy(
    spark, many_partitions, shape
):
    expected = list(compute_expected_manifest(ROWS, shape.fan_out))
    assert {row[-1] for row in expected} == {True, False}
    manifest_df = build_manifest(
        documents(spark, ROWS), copies={"text": "mirrored"}, shape=shape
    )
    assert_rows_equal(manifest_df, expected)


@pytest.mark.parametrize("rows", [[], ROWS[:1], ROWS[:12]])
def test_computes_digests_for_empty_and_small_tables(spark, nothing_is_broadcast, rows):
    expected = [
        (*row[:4], sha256_hex(*(step.replace("*", "") for step in row[4])), *row[5:])
        for row in (compute_expected_manifest(rows) if rows else [])
    ]
    assert_rows_equal(
        compute_manifest_digests(documents(spark, rows), {"text": "mirrored"}), expected
    )


def test_verify_rows_trusts_only_the_root_hash(spark):
    manifest_df = materialize(build_manifest(documents(spark, ROWS[:30] + ROWS[:1])))
    assert manifest_df.filter("NOT verified").isEmpty()
    # Forge two entries for a tampered row: one reuses another row's proof, and the other uses
    # a proof whose placeholder is already filled in with a valid leaf hash.
    first_entry = manifest_df.filter(f"doc_id = {ROWS[0][0]}").first()
    tampered_row = (5, "new", "en", "s", 3)
    forged_df = manifest_df.limit(1).withColumn(
        "leaf", lit(compute_leaf_hash(*tampered_row))
    )
    prefilled_proof = lit(
        [first_entry.proof[0].replace("*", first_entry.leaf), *first_entry.proof[1:]]
    )
    tampered_manifest_df = manifest_df.union(forged_df).union(
        forged_df.withColumn("proof", prefilled_proof)
    )

    copy_df = documents(spark, [ROWS[0], ROWS[20], tampered_row])
    expected = [(ROWS[0][0], True), (ROWS[20][0], True), (5, False)]
    assert_rows_equal(
        verify_rows(copy_df, tampered_manifest_df, first_entry.root), expected
    )
    assert (
        verify_rows(copy_df, tampered_manifest_df, sha256_hex("another"))
        .filter("verified")
        .isEmpty()
    )


def test_rejects_fan_out_below_two():
    with pytest.raises(InvalidInputError):
        TreeShape(fan_out=1)
