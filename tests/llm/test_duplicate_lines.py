"""Test fuzzy line deduplication against pure-Python SimHash and edit distance references."""

import re
from collections import Counter
from functools import cache
from itertools import combinations, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform
from xxhash import xxh64_intdigest

from poolflow.llm import bucket_links, duplicate_lines, excerpts
from poolflow.llm.duplicate_lines import (
    LineSimilarityConfig,
    drop_duplicate_lines,
    duplicate_line_report,
)
from poolflow.llm.pigeonholes import build_block_masks
from poolflow.llm.simhash import (
    SIMHASH_BITS,
    is_within_edits,
    is_within_edits_if_unlikely,
    with_simhash,
)
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows
from tests.llm import made_up_corpus as made_up
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    edit_distance,
    replace_random_words,
    id_sort_key,
    generate_text,
)

SIMILARITY_CONFIG = LineSimilarityConfig()
BLOCK_MASKS = build_block_masks(SIMILARITY_CONFIG.blocks, SIMILARITY_CONFIG.distance)
SPARK_HASH_SEED = 42


def normalised(line: str) -> str:
    return " ".join(re.findall(r"[\w\x00]+", line.lower()))


def reference_simhash(normalised_line: str) -> int:
    hashes = [
        xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        for word in set(normalised_line.split(" "))
    ]
    bit_counts = (
        (
            np.array(hashes, np.uint64)[:, None]
            >> np.arange(SIMHASH_BITS, dtype=np.uint64)
        )
        & 1
    ).sum(0)
    return sum(
        1 << bit for bit in range(SIMHASH_BITS) if 2 * bit_counts[bit] > len(hashes)
    )


@cache
def are_alike(one: str, other: str) -> bool:
    max_edits = (100 - SIMILARITY_CONFIG.percent) * max(len(one), len(other)) // 100
    return (
        abs(len(one) - len(other)) <= max_edits
        and edit_distance(one, other) <= max_edits
    )


def brute_force_report(rows: list[tuple]) -> tuple[Counter, int]:
    """Return the expected report and the number of similar pairs of distinct normalised lines."""
    sorted_rows = sorted(set(rows), key=lambda row: id_sort_key(row[0]))
    docs = [
        (doc_id, text, [] if text is None else text.split("\n"))
        for doc_id, text in sorted_rows
    ]
    distinct_lines = {
        norm for *_, lines in docs for line in lines if (norm := normalised(line))
    }
    edges = [
        pair for pair in combinations(sorted(distinct_lines), 2) if are_alike(*pair)
    ]
    components = made_up.reference_components(distinct_lines, edges)
    seen = set()
    report = Counter()
    for doc_id, text, lines in docs:
        removed_indices = []
        for index, normalised_line in enumerate(map(normalised, lines)):
            removed_indices += [index] * (normalised_line in seen)
            seen |= components.get(normalised_line, set())
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        report[
            doc_id, text and deduplicated_text, len(lines), tuple(removed_indices)
        ] += 1
    return report, len(edges)


def generate_rows_with_duplicates() -> list[tuple]:
    variants = [
        replace_random_words(generate_text(base, 45), seed, 1)
        for base in range(3)
        for seed in range(8)
    ]
    # Permutations of the same words share a SimHash, but only those that differ by one swap are similar.
    permutations = [Random(seed).sample(made_up.words(9, 24), 24) for seed in range(5)]
    shuffled = [
        " ".join(words)
        for order in permutations
        for words in (order, [*order[1::-1], *order[2:]])
    ]
    texts = [
        "Home | About us\n\n---\nfirst text\nhome, ABOUT   us!\n",
        "\nhome about us\r\n---\nÉTÉ chaud\nété chaud",
        "HOME ABOUT US",
        f"  𐐀𐐁 ok \t, wide{' ' * 5000}gap  \n𐐨𐐩 OK wide gap\n   \n𐐨𐐩 okwide",
        *(
            f"{line}\nown {generate_text(100 + n, 6)}"
            for n, line in enumerate([*variants, *shuffled])
        ),
        *[f"{generate_text(5, 50_000)}\nthe end"] * 2,
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "first text")]


def test_hashes_within_hamming_distance_share_a_bucket_key():
    for flipped_bits in combinations(range(SIMHASH_BITS), SIMILARITY_CONFIG.distance):
        assert any(
            not sum(1 << bit for bit in flipped_bits) & mask for mask in BLOCK_MASKS
        )


def test_simhash_uses_every_distinct_word_at_any_line_length(spark):
    word_counts = [1, 2, 7, 8, 100, 2**20 + 5]
    words = transform(sequence(lit(1), "n"), lambda number: number.cast("string"))
    lines_df = create_local_df(spark, [(n,) for n in word_counts], "n int").withColumn(
        "words", words
    )
    expected = {
        n: reference_simhash(" ".join(map(str, range(1, n + 1)))) for n in word_counts
    }
    assert dict(collect_rows(with_simhash(lines_df, ["n"], "words"))) == expected


def test_edit_distance_threshold_is_exact(spark):
    text = generate_text(1, 40, "cc")
    periodic = "ab é " * 40
    variants = [
        replace_random_words(text, 1, 3),
        text[60:],
        f"{text[90:]} {text[:90]}",
        generate_text(2, 40, "dd"),
        "x",
    ]
    pairs = [(text, other) for other in variants] + [
        (periodic, f"zz {periodic}ab"),
        ("a", "b"),
    ]
    pairs += [("a b", "a b c d"), ("a é c", "a xyz c"), ("a  b ", "a b"), ("", "a b")]
    rows = [
        (one, other, edit_distance(one, other) - shortfall, not shortfall)
        for pair in pairs
        for one, other in (pair, pair[::-1])
        for shortfall in (0, 1)
    ]
    rows.append(
        (
            generate_text(3, 30_000),
            replace_random_words(generate_text(3, 30_000), 1, 300),
            20_000,
            True,
        )
    )
    pairs_df = create_local_df(
        spark, rows, "one string, other string, edits int, expected boolean"
    )
    within_threshold = is_within_edits(col("one"), col("other"), col("edits"))
    assert all(
        actual == expected
        for actual, expected in collect_rows(
            pairs_df.select(within_threshold, "expected")
        )
    )


def test_edit_distance_threshold_is_exact_for_unlikely_matches(spark):
    text = f"{generate_text(1, 20, 'cc')} 𐐨 {generate_text(1, 5, 'dd')}"
    variants = [
        f"{text[:60]}{generate_text(2, 12, 'dd')}",
        f"{generate_text(2, 9)}{text[60:]}",
        text[:-9],
        "é",
        "",
    ]
    rows = [
        (one, other, edit_distance(one, other) - shortfall, not shortfall)
        for variant in variants
        for one, other in ((text, variant), (variant, text))
        for shortfall in (0, 1)
    ]
    rows.append(
        (
            generate_text(3, 30_000),
            replace_random_words(generate_text(3, 30_000), 1, 300),
            20_000,
            True,
        )
    )
    pairs_df = create_local_df(
        spark, rows, "one string, other string, edits int, expected boolean"
    )
    within_threshold = is_within_edits_if_unlikely(
        col("one"), col("other"), col("edits")
    )
    assert all(
        actual == expected
        for actual, expected in collect_rows(
            pairs_df.select(within_threshold, "expected")
        )
    )


@pytest.mark.parametrize("is_within", [is_within_edits, is_within_edits_if_unlikely])
def test_uses_fast_levenshtein_and_counts_any_character_as_one_edit(spark, is_within):
    rng, rows = Random(1), []
    for alphabet in ["ab ", "aé字\uffff ", "a𐐨𐐩😀 "] * 30:
        one, other = (
            "".join(rng.choices(alphabet, k=rng.randint(1, 70))) for _ in range(2)
        )
        for variant in (
            other,
            f"{other[:9]}{one}",
            f"{one[:30]}{other[:5]}{one[34:]}x",
        ):
            distance = edit_distance(one, variant)
            rows += [
                (one, variant, n, n >= distance) for n in (1, distance - 1, distance)
            ]
    pairs_df = create_local_df(
        spark, rows, "one string, other string, edits int, expected boolean"
    )
    result_df = pairs_df.select(
        is_within(col("one"), col("other"), col("edits")), "expected"
    )
    assert all(actual == expected for actual, expected in collect_rows(result_df))
    assert (
        "getLevenshteinDistance"
        in result_df._jdf.queryExecution().analyzed().toString()
    )


def test_keeps_one_line_per_connected_component(spark):
    expected, edge_count = brute_force_report(generate_rows_with_duplicates())
    report = collect_rows(
        duplicate_line_report(create_corpus_df(spark, generate_rows_with_duplicates()))
    )
    assert Counter((*row[:3], tuple(row[3])) for row in report) == expected
    assert edge_count > 20


def add_evenly_spaced_typos(line: str, interval: int) -> str:
    """Return the line with one synthetic typo every `interval` characters."""
    return "".join(
        "9" if index % interval == interval // 2 else c for index, c in enumerate(line)
    )


def test_recall_is_at_least_90_percent_for_each_edit_type(spark):
    pair_generators = [
        lambda n: (
            line := generate_text(n, 10 + n % 20, "bb"),
            replace_random_words(line, n % 10, 1),
        ),
        lambda n: (
            line := generate_text(n, 40, "cc"),
            replace_random_words(line, n % 10, 4),
        ),
        lambda n: (
            line := generate_text(n, 20, "dd"),
            f"{generate_text(-n, 3, 'dd')} {line}",
        ),
        lambda n: (
            line := generate_text(n, 15, "bb"),
            add_evenly_spaced_typos(line, 25),
        ),
        lambda n: (
            line := generate_text(n, 12, "dd").replace(" ", ""),
            add_evenly_spaced_typos(line, 30),
        ),
    ]
    pairs = {n: pair_generators[n % len(pair_generators)](n) for n in range(1, 251)}
    rows = [(n, "\n".join(pair)) for n, pair in pairs.items()]
    report = duplicate_line_report(create_corpus_df(spark, rows)).collect()
    detected_ids = {row.doc_id for row in report if row.removed_lines}
    similar_ids = {n for n, pair in pairs.items() if are_alike(*pair)}
    assert detected_ids <= similar_ids
    for edit_type in range(len(pair_generators)):
        expected_ids = {n for n in similar_ids if n % len(pair_generators) == edit_type}
        assert (
            len(expected_ids & detected_ids) >= 0.9 * len(expected_ids) > 35
        ), edit_type


def add_random_typos(line: str, similarity_percent: int, seed: int) -> str:
    """Return the line with as many randomly placed synthetic typos as `similarity_percent` allows."""
    rng, chars = Random(seed), list(line)
    for index in rng.sample(
        range(len(line)), len(line) * (100 - similarity_percent) // 100
    ):
        can_delete = " " not in f" {line} "[index : index + 3]
        chars[index] = rng.choice(["9", f"{line[index]}9", "" if can_delete else "9"])
    return "".join(chars)


def test_recall_is_at_least_90_percent_down_to_threshold_at_every_length(spark):
    cases = list(product([80, 85, 90, 95], [15, 16, 40, 120, 600])) * 20
    lines = [
        generate_text(n, 300, "bb")[:length].strip()
        for n, (_, length) in enumerate(cases)
    ]
    rows = [
        (n, f"{line}\n{add_random_typos(line, cases[n][0], n)}")
        for n, line in enumerate(lines)
    ]
    report = duplicate_line_report(create_corpus_df(spark, rows)).collect()
    detected_counts = Counter(
        cases[row.doc_id] for row in report if 1 in row.removed_lines
    )
    assert {
        case: detected_counts[case] for case in cases if detected_counts[case] < 18
    } == {}


def test_candidate_pairs_stay_linear_for_templated_lines_in_split_cells(
    spark, monkeypatch
):
    for name, value in {"CELL_ROWS": 256, "WAVE_ROWS": 40_000}.items():
        monkeypatch.setattr(excerpts, name, value)
    original_links = duplicate_lines._links
    candidate_counts = []

    def count_candidates(pairs_df, *args):
        candidate_counts.append(pairs_df.filter("node != other").distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(duplicate_lines, "_links", count_candidates)
    lines = [
        f"{generate_text(0, 20)} {Random(n).randbytes(40).hex()}" for n in range(1500)
    ]
    variants = [
        f"{line[:-60]}{add_evenly_spaced_typos(line[-60:], 15)}x" for line in lines[:50]
    ]
    report = duplicate_line_report(
        create_corpus_df(spark, enumerate(lines + variants))
    ).collect()
    assert {row.doc_id for row in report if row.removed_lines} == set(range(1500, 1550))
    assert candidate_counts[0] < SIMILARITY_CONFIG.excerpts * len(report)


@pytest.mark.parametrize("block_lines", [256, 7])
def test_links_similar_lines_in_a_bucket_regardless_of_its_centre(
    spark, monkeypatch, block_lines
):
    monkeypatch.setattr(bucket_links, "BLOCK_LINES", block_lines)
    rows = list(enumerate(made_up.generate_same_bucket_lines()))
    assert len({reference_simhash(line) for _, line in rows}) == 1
    expected, edge_count = brute_force_report(rows)
    report = collect_rows(duplicate_line_report(create_corpus_df(spark, rows)))
    assert Counter((*row[:3], tuple(row[3])) for row in report) == expected
    assert edge_count >= 30


@pytest.mark.parametrize("is_split", [False, True])
def test_finds_similar_lines_when_many_lines_share_excerpts(
    spark, monkeypatch, is_split
):
    if is_split:
        monkeypatch.setattr(excerpts, "CELL_ROWS", 1)
        monkeypatch.setattr(excerpts, "SAMPLED_ROWS_PER_CELL", 1)
        monkeypatch.setattr(bucket_links, "BLOCK_LINES", 7)
    rows = list(enumerate(made_up.generate_common_prefix_lines()))
    expected, edge_count = brute_force_report(rows)
    report = collect_rows(duplicate_line_report(create_corpus_df(spark, rows)))
    assert sum(len(row[3]) for row in report) == edge_count == 20
    assert Counter((*row[:3], tuple(row[3])) for row in report) == expected


def test_restores_spark_conf_and_removes_intermediate_tables(spark):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"), "poolflow")
    conf_before = spark.conf.getAll
    dirs_before = set(scratch_root.glob("scratch/*"))
    report_df = duplicate_line_report(create_corpus_df(spark, EDGE_CASE_ROWS))
    assert (
        spark.conf.getAll == conf_before
        and len(set(scratch_root.glob("scratch/*")) - dirs_before) == 2
    )
    assert report_df.count() == len(set(EDGE_CASE_ROWS))


def test_finds_all_similar_pairs_of_very_short_lines(spark):
    lines = [
        generate_text(n, 9, "dd").replace(" ", "")[: 4 + n % 12] for n in range(60)
    ]
    rows = [
        (n, f"{line}\n{add_evenly_spaced_typos(line, 5)}\n{line[1:]}")
        for n, line in enumerate(lines)
    ]
    expected, edge_count = brute_force_report(rows)
    report = collect_rows(duplicate_line_report(create_corpus_df(spark, rows)))
    assert Counter((*row[:3], tuple(row[3])) for row in report) == expected
    assert edge_count > 80


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_drops_only_documents_that_lose_all_words(spark):
    deduplicated_df = drop_duplicate_lines(
        docs_df := create_corpus_df(spark, generate_rows_with_duplicates())
    )
    report, _ = brute_force_report(generate_rows_with_duplicates())
    expected = Counter(row[:2] for row in report if not row[3] or normalised(row[1]))
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == expected
    assert len(report) - len(expected) == 3
    made_up.assert_columns_unchanged(deduplicated_df, docs_df)
