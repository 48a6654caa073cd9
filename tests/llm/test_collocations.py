"""Test collocation mining and stripe counts against brute-force n-gram counting in Python."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from poolflow.errors import InvalidInputError
from poolflow.llm import collocations, stripes
from poolflow.llm.collocations import PhraseConfig, mine_collocations
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, create_corpus_df

VOCABULARY = "the of A b c dd É é 𝒳 \uff5e x\x00y new york city".split(" ")
SEPARATORS = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?!", "\x0b", "\xa0"]


def generate_phrase_text(seed: int, count: int) -> str:
    rng = Random(seed)
    phrases = [*VOCABULARY, "New York", "new york city", "of the", f"rare{seed}"]
    return "".join(rng.choice(phrases) + rng.choice(SEPARATORS) for _ in range(count))


ROWS = [
    (n, generate_phrase_text(n, 60), ["en", "de", None, "und"][n % 4])
    for n in range(40)
]
ROWS += [
    (50, generate_phrase_text(50, 20_000), "en"),
    (51, "ha " * 30, "xx"),
    (52, "too few", "yy"),
    ROWS[0],
]
ROWS += [(*row, "en") for row in EDGE_CASE_ROWS]


def count_phrases(rows, max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for size in range(1, max_words + 1):
                ngrams = (
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
                counts[lang or "und"].update(ngrams)
    return counts


def brute_force_collocations(rows, top_k: int, rule: PhraseConfig):
    for lang, counts in count_phrases(rows, rule.max_words).items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            " ".join(p): p
            for p in counts
            if len(p) > 1 and counts[p] >= rule.least_count
        }
        scored = []
        for text, phrase in candidates.items():
            freq = counts[phrase]
            superphrase_counts = (
                counts[p]
                for t, p in candidates.items()
                if t != text and f" {text} " in f" {t} "
            )
            if not any(
                100 * count >= rule.subsumed_percent * freq
                for count in superphrase_counts
            ):
                splits = [
                    (k, counts[phrase[:k]], counts[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                score, _, *part_counts = min(
                    (10**6 * freq * freq // (split[1] * split[2]), *split)
                    for split in splits
                )
                scored.append((text, freq, *part_counts, total_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )


@pytest.fixture
def docs(spark):
    return create_corpus_df(spark, ROWS, ", lang string").withColumns(
        dict.fromkeys("alrn", lit(0))
    )


@pytest.mark.parametrize("rule", [PhraseConfig(), PhraseConfig(4, 5, 30)])
def test_collocations_match_brute_force(docs, rule):
    expected = list(brute_force_collocations(ROWS, 2000, rule))
    assert {row[0] for row in expected} == {"en", "de", "und", "xx"}
    assert_rows_equal(mine_collocations(docs, 2000, rule), expected)


def test_stripe_slicing_and_top_k_merging_preserve_results(
    docs, monkeypatch, nothing_is_broadcast, many_partitions
):
    monkeypatch.setattr(collocations, "LISTS_PER_MERGE", 3)
    result_df = mine_collocations(docs, 7, slice_occurrences=50)
    assert_rows_equal(result_df, brute_force_collocations(ROWS, 7, PhraseConfig()))


def test_skewed_prefix_is_sliced_and_keeps_exact_total(spark):
    rows = [(1, " ".join(f"the w{n % 500}" for n in range(4000)) + " the", "en")]
    stripes_df = stripes.count_stripes(
        create_corpus_df(spark, rows, ", lang string"), 2, 8, 100
    )
    slice_sizes = [
        len(row.next) for row in stripes_df.filter("prefix = 'the'").collect()
    ]
    assert len(slice_sizes) > 40 and max(slice_sizes) < 30
    summary_df = stripes.summarize_prefixes(stripes_df).filter("prefix IN ('', 'the')")
    assert_rows_equal(summary_df, [("en", "", 8001, 4001), ("en", "the", 4001, 8)])


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq, large_count = 10**15 - 1, 10**15
    totals = {
        "x": large_count,
        "y z": large_count + 1,
        "x y": large_count + 2,
        "z": large_count,
        "y": large_count,
    }
    summaries_df = create_local_df(
        spark,
        [("en", *item) for item in totals.items()],
        "lang string, prefix string, total bigint",
    )
    candidates_df = create_local_df(
        spark,
        [("en", "x y z", freq, 3)],
        "lang string, phrase string, a bigint, words int",
    )
    scored_df = collocations._score_candidates(candidates_df, summaries_df)
    assert_rows_equal(
        scored_df.select("score", "l", "r"), [(999_999, large_count, large_count + 1)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, " .\n", "en")]]
)
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert_rows_equal(
        mine_collocations(create_corpus_df(spark, rows, ", lang string"), 5), []
    )


def test_rejects_max_words_below_two():
    with pytest.raises(InvalidInputError):
        PhraseConfig(max_words=1)
