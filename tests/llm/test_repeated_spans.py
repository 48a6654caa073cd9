"""Test suffix automata and repeated span removal against brute-force sliding window counts."""

from collections import Counter
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from poolflow.llm.reference_passages import build_reference_index
from poolflow.llm.repeated_spans import remove_repeated_spans
from poolflow.llm.suffix_automaton import SuffixAutomaton
from poolflow.llm.words import Words
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    generate_text,
)

WINDOW_SIZE = 8


def get_sliding_windows(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def get_repeated_positions(words: list, window_counts: Counter, size: int) -> set[int]:
    starts = (
        start
        for start, window in enumerate(get_sliding_windows(words, size))
        if window_counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(size)}


def make_repeated_span_rows() -> list[tuple]:
    passage = generate_text(1, 20)
    base_text = generate_text(2, 90)
    texts = [
        *(
            f"{generate_text(seed, 12)}\n{passage}  {generate_text(seed + 100, 9)}"
            for seed in range(10, 90)
        ),
        *(replace_random_words(base_text, seed, 3) for seed in range(6)),
        *(
            f"{generate_text(3, WINDOW_SIZE - 1, 'bb')} {word} {generate_text(3, WINDOW_SIZE, 'cc')}"
            for word in "xy"
        ),
        *(
            " ".join([word] * length)
            for word, length in [("eight", 8), ("nine", 9), ("many", 900)]
        ),
        "tick tock " * 5,
        f"{generate_text(4, 10)} between {generate_text(4, 10)}",
        f"{generate_text(5, 10)} between {generate_text(5, 10).upper()}",
        f"{generate_text(6, 100_000)} {generate_text(7, 700)}",
        generate_text(7, 700),
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(7000, generate_text(8, 30))] * 2,
        (None, passage),
    ]


WORD_LIST_STRATEGY = st.lists(st.sampled_from("abc"), max_size=14)


@given(
    st.lists(st.tuples(WORD_LIST_STRATEGY, st.integers(1, 2)), min_size=1, max_size=4),
    st.lists(WORD_LIST_STRATEGY),
)
def test_automaton_finds_windows_repeated_in_reference_passages(passages, texts):
    def to_words(sequences):
        return Words.split(pa.array(map(" ".join, sequences), pa.string()))

    reference, counts = zip(*passages, strict=True)
    window_counts = Counter(
        window
        for passage, count in passages
        for window in get_sliding_windows(passage, 3) * count
    )
    words = to_words(texts := [*texts, *reference])
    spans = SuffixAutomaton.build(to_words(reference), np.array(counts)).repeats(
        words, 3
    )
    text_offsets = zip(words.offsets, texts, strict=False)
    expected = {
        offset + pos
        for offset, text in text_offsets
        for pos in get_repeated_positions(text, window_counts, 3)
    }
    assert {
        pos for span in zip(*spans, strict=True) for pos in range(*span)
    } == expected


def assert_matches_reference(spark, **size_limits: int) -> dict:
    words_by_row = {
        row: (row[1] or "").encode().split() for row in make_repeated_span_rows()
    }
    window_counts = Counter(
        window
        for words in words_by_row.values()
        for window in get_sliding_windows(words, WINDOW_SIZE)
    )
    expected = Counter()
    for (doc_id, _), words in words_by_row.items():
        removed_positions = frozenset(
            get_repeated_positions(words, window_counts, WINDOW_SIZE)
        )
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[
            doc_id,
            remaining_words,
            len(words),
            len(removed_positions),
            removed_positions,
        ] += 1

    rows = remove_repeated_spans(
        create_corpus_df(spark, make_repeated_span_rows()), WINDOW_SIZE, **size_limits
    ).collect()
    actual = Counter(
        (
            doc_id,
            tuple(text.encode().split()),
            *counts,
            frozenset(chain(*starmap(range, spans))),
        )
        for doc_id, text, *counts, spans in rows
    )
    assert actual == expected
    return {row.doc_id: row.text for row in rows}


def test_broadcast_automata_remove_every_repeated_window(spark):
    texts = assert_matches_reference(spark)
    assert texts[9002] == dict(EDGE_CASE_ROWS)[9002]
    assert any(
        f"{generate_text(10 + n, 12)}\n{generate_text(110 + n, 9)}" == texts[n]
        for n in range(80)
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize("broadcast_words", [0, 400])
def test_small_shards_and_split_groups_match_reference(spark, broadcast_words):
    assert_matches_reference(spark, shard_words=200, broadcast_words=broadcast_words)


def test_splitting_near_duplicate_groups_adds_no_index_entries(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (seed, replace_random_words(generate_text(2, 60), seed, 1))
            for seed in range(300)
        ],
    )
    unsplit_index, split_index = (
        build_reference_index(docs_df, WINDOW_SIZE, word_limit)
        for word_limit in (10**6, 100)
    )
    assert unsplit_index.splits is None and split_index.splits is not None
    assert split_index.places.count() == unsplit_index.places.count()
