"""Test fuzzy matching of benchmark items against a full-matrix edit distance reference."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolflow.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    count_item_hits,
)
from poolflow.llm.edit_search import ItemIndex, min_edit_distance
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    edit_distance,
    generate_text,
)

ITEM, OTHER_ITEM = (
    generate_text(seed, 40, "cc").replace(" ", "")[:100] for seed in (1, 2)
)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, OTHER_ITEM),
    (None, OTHER_ITEM),
    (3, "text"),
    (4, None),
    (5, ""),
]


def item_with_typos(num_edits: int) -> str:
    """Return `ITEM` with `num_edits` evenly spaced synthetic substitutions."""
    return "".join(
        "9" if n % 9 == 4 and n < 9 * num_edits else c for n, c in enumerate(ITEM)
    )


CONTAMINATED_DOCS = {
    (1, f"{generate_text(3, 100_000)} {ITEM}"): [(1, 0, 100)],
    (2, f"...{ITEM[:50].upper()},\n{ITEM[50:]}!"): [(1, 1, 100)],
    (3, f"before {item_with_typos(10)} after"): [(1, 10, 100)],
    (4, f"{item_with_typos(6)} {OTHER_ITEM} {item_with_typos(2)}"): [
        (None, 0, 100),
        (1, 2, 100),
        (2, 0, 100),
    ],
    (None, ITEM[7:]): [(1, 7, 100)],
    **{row: [(3, 0, 4)] for row in EDGE_CASE_ROWS if "text" in (row[1] or "").split()},
}
CLEAN_DOCS = [
    (5, item_with_typos(11)),
    (6, ITEM[:60]),
    (7, ITEM[60:]),
    (8, generate_text(9, 500, "cc")),
]
CLEAN_DOCS += [row for row in EDGE_CASE_ROWS if row not in CONTAMINATED_DOCS]


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=90))
def test_myers_distance_is_minimum_over_all_substrings(pattern, text):
    assert min_edit_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("abc", min_size=4, max_size=80), min_size=1, max_size=3), st.data()
)
def test_index_filters_have_no_false_negatives(items, data):
    max_edit_percent = data.draw(st.sampled_from([0, 2, 10, 25]))
    texts = []
    for text in items:
        for _ in range(
            data.draw(st.integers(0, 1 + len(text) * max_edit_percent // 100))
        ):
            position, num_deleted = data.draw(
                st.tuples(st.integers(0, len(text)), st.integers(0, 1))
            )
            text = (
                text[:position]
                + data.draw(st.text("ax", max_size=1))
                + text[position + num_deleted :]
            )
        texts.append(data.draw(st.text("abc", max_size=9)) + text)
    for text, matches in zip(
        texts, ItemIndex(items, max_edit_percent).search(texts), strict=True
    ):
        distances = {
            n: edit_distance(item, text, anywhere=True) for n, item in enumerate(items)
        }
        assert matches == {
            n: d
            for n, d in distances.items()
            if 100 * d <= max_edit_percent * len(items[n])
        }


@pytest.fixture
def benchmark_items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_finds_items_within_edit_threshold_in_any_block(spark, benchmark_items):
    rows = [*CONTAMINATED_DOCS, *CONTAMINATED_DOCS, *CLEAN_DOCS]
    report = contamination_report(
        create_corpus_df(spark, rows), benchmark_items, block_chars=120
    ).collect()
    actual = Counter(
        (doc_id, is_contaminated, tuple(map(tuple, leaks)))
        for doc_id, is_contaminated, leaks in report
    )
    assert actual == Counter(
        (row[0], row in CONTAMINATED_DOCS, tuple(CONTAMINATED_DOCS.get(row, ())))
        for row in rows
    )


def test_short_items_require_exact_whole_word_match(spark):
    # The questions and documents are synthetic.
    items = [(1, "哪条河最长？"), (2, "Who is Al?"), (3, "who is al"), (4, "?!")]
    expected = {
        "请问哪条河最长？不知道。": [(1, 0, 6)],
        "请问哪条江最长？": [],
        "WHO is\nAl": [(2, 0, 9), (3, 0, 9)],
        "They asked «who is Al» twice.": [(2, 0, 9), (3, 0, 9)],
        "who is alone": [],
        "anywho is al": [],
        "who is el": [],
        "?!": [],
    }
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    report = contamination_report(
        create_corpus_df(spark, enumerate(expected)), benchmark_df
    ).collect()
    actual = {row.doc_id: list(map(tuple, row.leaks)) for row in report}
    assert actual == dict(enumerate(expected.values()))


def test_report_matches_brute_force_down_to_minimum_fuzzy_match_length(spark):
    texts = [generate_text(seed, 30, "bb") for seed in range(12)]
    items = [
        texts[n][20 : 30 + 5 * n].strip().replace("e", "x", n % 4) for n in range(1, 10)
    ]
    expected = [
        (doc_id, item_id, edits, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := edit_distance(item, text, anywhere=True)) <= len(item) // 10
    ]
    assert any(edits == 1 and item_length < 20 for *_, edits, item_length in expected)
    benchmark_df = create_local_df(
        spark, enumerate(items), "item_id bigint, text string"
    )
    report_df = contamination_report(
        create_corpus_df(spark, enumerate(texts)), benchmark_df
    )
    assert (
        sorted(collect_rows(report_df.selectExpr("doc_id", "inline(leaks)")))
        == expected
    )


def test_common_phrases_drop_documents_only_when_exemption_is_disabled(spark, caplog):
    docs_df = create_corpus_df(
        spark,
        [(n, f"a {generate_text(n, 5)} {ITEM if n < 20 else ''}") for n in range(50)],
    )
    benchmark_df = create_local_df(
        spark, [(1, ITEM), (None, "A.")], "item_id bigint, text string"
    )
    assert (
        drop_contaminated(docs_df, benchmark_df).count() == 30
        and "ordinary" in caplog.text
    )
    assert drop_contaminated(docs_df, benchmark_df, spared=None).count() == 0
    hits = collect_rows(count_item_hits(contamination_report(docs_df, benchmark_df)))
    assert set(hits) == {(1, 100, 20), (None, 1, 50)}


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_drops_only_contaminated_rows(spark, benchmark_items):
    clean_df = drop_contaminated(
        docs_df := create_corpus_df(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS]),
        benchmark_items,
    )
    assert Counter(collect_rows(clean_df.select("doc_id", "text"))) == Counter(
        CLEAN_DOCS
    )
    made_up.assert_columns_unchanged(clean_df, docs_df)
    assert (
        drop_contaminated(docs_df, benchmark_items.limit(0)).count() == docs_df.count()
    )
