"""Test exact deduplication with rows that diverge at each stage of candidate refinement."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, sha2, when

from poolflow.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from poolflow.sources import scratch
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    id_sort_key,
    generate_text,
)

LONG_TEXT = generate_text(1, 200_000)
TEXTS = [
    "abcd",
    "a b\ncd",
    "a\tbc\rd",
    "abce",
    "xbcd",
    "abcde",
    "ABCD",
    "ab cd",
    "é",
    "ab",
]
ROWS = [
    *enumerate([*TEXTS, f"{LONG_TEXT}a", f"{LONG_TEXT}b", f" {LONG_TEXT}b"]),
    (None, "ab c d"),
    *EDGE_CASE_ROWS,
]


def compute_expected_duplicates() -> list[tuple]:
    content_by_row = {row: b"".join((row[1] or "").encode().split()) for row in ROWS}
    expected = []
    for row in content_by_row:
        group = [
            other
            for other in content_by_row
            if content_by_row[other] == content_by_row[row]
        ]
        canonical_row = min(
            group, key=lambda other: (-len(other[1] or ""), id_sort_key(other[0]))
        )
        expected.append((*row, canonical_row[0], len(group), canonical_row == row))
    return expected


def test_keeps_longest_text_in_each_duplicate_group(spark):
    groups_df = exact_duplicate_groups(create_corpus_df(spark, ROWS), prefix_chars=2)
    assert Counter(collect_rows(groups_df)) == Counter(compute_expected_duplicates())


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_drop_exact_duplicates_keeps_one_row_per_group(spark):
    deduplicated_df = drop_exact_duplicates(docs_df := create_corpus_df(spark, ROWS))
    expected = Counter(row[:2] for row in compute_expected_duplicates() if row[-1])
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == expected
    made_up.assert_columns_unchanged(deduplicated_df, docs_df)


def test_computes_full_hash_only_for_duplicate_candidates(spark, monkeypatch):
    original_sha2 = sha2
    original_write = scratch._write_and_read
    plans = []

    def hash_candidates_only(content, num_bits):
        error = raise_error(concat(lit("hashed "), content))
        return when(
            content.startswith("ab"), original_sha2(content, num_bits)
        ).otherwise(error)

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(F, "sha2", hash_candidates_only)
    monkeypatch.setattr(scratch, "_write_and_read", record_plan_and_write)
    docs_df = create_corpus_df(
        spark, list(enumerate(["abcd", "ab cd", "abce", "xbcd", "other length"]))
    )
    deduplicated_df = scratch.materialize(
        drop_exact_duplicates(docs_df, prefix_chars=2)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 4]
    assert not any(re.search(r"xxhash64\(doc_id#\w+, text#", plan) for plan in plans)


def test_null_id_does_not_collide_with_max_id(spark):
    max_id = 2**63 - 1
    docs_df = create_corpus_df(spark, [(None, "same"), (max_id, "other"), (1, "same")])
    assert Counter(
        collect_rows(exact_duplicate_groups(docs_df).drop("text"))
    ) == Counter([(None, 1, 2, False), (max_id, max_id, 1, True), (1, 1, 2, True)])
