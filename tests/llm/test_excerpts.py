"""Test the sorted-neighbourhood comparison of excerpts."""

from random import Random

from poolflow.llm import excerpts
from poolflow.sources.tables import create_local_df
from tests.comparison import collect_rows
from tests.llm.made_up_corpus import edit_distance

SCHEMA = "cell long, node long, rank long, size int, place int, excerpt binary"


def test_neighbours_are_compared_before_explode(spark):
    texts = [
        b"a quiet morning",
        b"a quiet mourning",
        b"b something else",
        b"c quiet morning",
    ]
    rows = [(0, node, node, len(text), 1, text) for node, text in enumerate(texts)]
    schema = "cell long, node long, rank long, size int, place int, excerpt binary"
    neighbours_df = excerpts._find_neighbours(create_local_df(spark, rows, schema), 80)
    assert sorted(collect_rows(neighbours_df.select("node", "other"))) == [
        (1, 0),
        (3, 0),
        (3, 1),
    ]

    plan_lines = (
        neighbours_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert not any("Generate" in line and "levenshtein" in line for line in plan_lines)
    assert any("Filter" in line and "levenshtein" in line for line in plan_lines)


def test_excerpts_are_sorted_as_strings_and_levenshtein_is_evaluated_once(spark):
    neighbours_df = excerpts._find_neighbours(
        create_local_df(spark, [(0, 0, 0, 1, 1, b"a")], SCHEMA), 80
    )
    plan_lines = (
        neighbours_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert sum("levenshtein" in line for line in plan_lines) == 1
    assert dict(neighbours_df.dtypes)["excerpt"] == "string"


def test_edit_distance_counts_bytes_for_any_common_prefix_length(spark):
    # Synthetic data: bytes of multi-byte characters in random order, which is not valid UTF-8.
    rng = Random(1)
    alphabet = "abé字😀".encode()
    pairs = []
    for prefix_length in list(range(excerpts.EXCERPT_BYTES - 1)) * 6:
        original = bytes(rng.choices(alphabet, k=excerpts.EXCERPT_BYTES - 1))
        inserted = bytes(rng.choices(alphabet, k=rng.randint(1, 16)))
        pairs.append(
            sorted(
                [
                    original,
                    (original[:prefix_length] + inserted + original[prefix_length:])[
                        : len(original)
                    ],
                ]
            )
        )
    rows = [
        (cell, 2 * cell + rank, rank, 100, 1, text)
        for cell, pair in enumerate(pairs)
        for rank, text in enumerate(pair)
    ]
    neighbours_df = excerpts._find_neighbours(create_local_df(spark, rows, SCHEMA), 80)

    distances = [
        edit_distance(*(text.decode("latin-1") for text in pair)) for pair in pairs
    ]
    expected = [
        (2 * n + 1, 2 * n, True)
        for n, distance in enumerate(distances)
        if distance <= 12
    ]
    assert (
        sorted(collect_rows(neighbours_df.select("node", "other", "is_similar")))
        == expected
    )
    assert {12, 13} <= set(distances)
