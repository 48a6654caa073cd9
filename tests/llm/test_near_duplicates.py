"""Test MinHash signatures, and near-duplicate groups against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from poolflow.llm.minhash import MinHashConfig, merge_labels, compute_signatures
from poolflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    create_corpus_df,
    replace_random_words,
    id_sort_key,
    generate_text,
)

SIMILARITY_CONFIG = MinHashConfig(shingle_words=3, percent=85)


def get_shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1))
    return frozenset(tuple(words[start : start + size]) for start in starts) - {()}


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold_percent: int
) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def compute_expected_clusters(rows: list[tuple], rule: MinHashConfig) -> Counter:
    shingles = {row: get_shingles(row[1], rule.shingle_words) for row in rows}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b], rule.percent)
    )
    components = reference_components(shingles, edges)
    canonical_rows = {
        row: min(components[row], key=lambda other: id_sort_key(other[0]))
        for row in shingles
    }
    return Counter(
        (row[0], len(shingles[row]), canonical_rows[row][0], canonical_rows[row] == row)
        for row in shingles
    )


def make_near_duplicate_rows() -> list[tuple]:
    base_text = generate_text(1, 100)
    boilerplate = generate_text(2, 80)
    numbered_words = [f"n{n}" for n in range(22)]
    edit_chain = [generate_text(3, 100)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(40)),
        *(
            f"{boilerplate} {generate_text(seed, 6 + seed % 9)}"
            for seed in range(10, 30)
        ),
        *reversed(edit_chain),
        *(" ".join(numbered_words[:length]) for length in (22, 19, 15)),
        *("Two Words", "two\n\twords ", "two", "É b c", "é b c"),
        generate_text(4, 60_000),
        replace_random_words(generate_text(4, 60_000), 1, 500),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    shingle_rows = np.random.default_rng(0).integers(
        0, 2**64, (60, size + size // 2), np.uint64
    )
    left_signatures, right_signatures = (
        compute_signatures(list(shingle_rows[:, start : start + size]), 128)
        for start in (0, size // 2)
    )
    assert (left_signatures == right_signatures).mean() == pytest.approx(
        1 / 3, abs=0.03
    )
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(left_signatures, shingle_rows, strict=True)
    )


def test_uses_minimum_band_count_for_target_miss_rate():
    miss_rates = [
        (1 - 0.85**6) ** bands
        for bands in (SIMILARITY_CONFIG.bands, SIMILARITY_CONFIG.bands - 1)
    ]
    assert miss_rates[0] <= SIMILARITY_CONFIG.miss_rate < miss_rates[1]


@given(st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=12))
def test_merge_labels_matches_connected_components(shingle_sets):
    nodes = range(len(shingle_sets))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 60)
    ]
    shingle_arrays = [
        np.array(sorted(shingles), np.uint64) for shingles in shingle_sets
    ]
    merged_labels = merge_labels(
        shingle_arrays, np.array(nodes), MinHashConfig(percent=60)
    )
    assert merged_labels.tolist() == [
        min(component) for component in reference_components(nodes, edges).values()
    ]


def test_groups_match_all_pairs_comparison(spark):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, rows), SIMILARITY_CONFIG
    )
    assert Counter(collect_rows(groups_df)) == compute_expected_clusters(
        rows, SIMILARITY_CONFIG
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_splitting_candidate_groups_into_blocks_preserves_all_edges(spark):
    docs_df = create_corpus_df(spark, rows := make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(
        docs_df, SIMILARITY_CONFIG, block_shingles=600
    )
    expected = [
        doc_id
        for doc_id, *_, is_kept in compute_expected_clusters(
            rows, SIMILARITY_CONFIG
        ).elements()
        if is_kept
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)
    made_up.assert_columns_unchanged(deduplicated_df, docs_df)
