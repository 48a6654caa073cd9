"""Test audits of full dataset copies against manifests built in pure Python."""

import pytest

from poolflow.errors import InvalidInputError
from poolflow.llm.manifest_audit import audit_copy
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.test_merkle import ROWS, compute_expected_manifest, documents

MANIFEST_ENTRIES = list(compute_expected_manifest(ROWS))
MERKLE_ROOT = MANIFEST_ENTRIES[0][3]


def create_manifest_df(spark, entries):
    rows = [(doc_id, leaf, proof) for doc_id, leaf, _, _, proof, *_ in entries]
    return create_local_df(
        spark, rows, "doc_id bigint, leaf string, proof array<string>"
    )


def test_identical_copy_has_no_findings_despite_duplicate_entries(spark):
    manifest_df = create_manifest_df(spark, MANIFEST_ENTRIES + MANIFEST_ENTRIES[:20])
    assert audit_copy(documents(spark, ROWS[::-1]), manifest_df, MERKLE_ROOT).isEmpty()


def test_reports_each_discrepancy_type(spark):
    missing, altered, duplicated, *unchanged_rows, missing_duplicate = ROWS
    # Deliberately corrupt the copy with an altered, a duplicated and an added row.
    corrupted_rows = [
        (altered[0], "", *altered[2:]),
        duplicated,
        duplicated,
        (None, "new", "en", "s", 3),
    ]
    findings_df = audit_copy(
        documents(spark, unchanged_rows + corrupted_rows),
        create_manifest_df(spark, MANIFEST_ENTRIES),
        MERKLE_ROOT,
    )
    expected = [
        (missing[0], "missing", 1, 0),
        (missing_duplicate[0], "missing", 1, 0),
        (altered[0], "altered", 1, 1),
        (duplicated[0], "repeated", 0, 1),
        (None, "added", 0, 1),
    ]
    assert_rows_equal(findings_df, expected)


@pytest.mark.parametrize(
    "dropped", [1, 8, 9, len(MANIFEST_ENTRIES)], ids=["leaf", "run", "group", "all"]
)
def test_raises_when_rows_are_dropped_from_both_copy_and_manifest(spark, dropped):
    dropped_ids = {entry[0] for entry in MANIFEST_ENTRIES[:dropped]}
    copy_df = documents(spark, [row for row in ROWS if row[0] not in dropped_ids])
    with pytest.raises(InvalidInputError, match="all the leaves"):
        audit_copy(
            copy_df, create_manifest_df(spark, MANIFEST_ENTRIES[dropped:]), MERKLE_ROOT
        )


def test_internal_node_cannot_replace_its_leaves(spark):
    # Forge an entry that presents the first group's subtree root as a leaf, replacing its nine rows.
    _, _, subroot, _, proof, *_ = MANIFEST_ENTRIES[0]
    manifest_df = create_manifest_df(
        spark, [(-1, subroot, None, None, proof[2:]), *MANIFEST_ENTRIES[9:]]
    )
    assert_rows_equal(
        audit_copy(documents(spark, ROWS[9:]), manifest_df, MERKLE_ROOT),
        [(-1, "missing", 1, 0)],
    )


@pytest.mark.parametrize("size", [0, 1])
def test_audits_datasets_too_small_for_a_proof(spark, size):
    entries = list(compute_expected_manifest(ROWS[:size])) if size else []
    root = entries[0][3] if entries else None
    findings_df = audit_copy(
        documents(spark, ROWS[: size + 1]), create_manifest_df(spark, entries), root
    )
    assert_rows_equal(findings_df, [(ROWS[size][0], "added", 0, 1)])
