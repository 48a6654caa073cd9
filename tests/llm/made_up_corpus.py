"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

from collections.abc import Hashable, Iterable
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from poolflow.sources.tables import create_local_df

SYLLABLES = {
    "aa": "ka lo mi nu ta re si po".split(),
    "bb": "sch ung ber keit ach zu ge lich".split(),
    "cc": "é eau ment oi que tre ç elle".split(),
    "dd": "жи ва но ст ра ко ле ть".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "doc_key _work0 _work2 row bucket draw node kept score leaks count size a.b".split()
)

# Null, empty, blank and non-alphabetic texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "12 + 34 = 46"),
    (9004, "Ünï cödé 𝒳 \x00 text"),
    (9005, "this very row is there twice"),
    (9005, "this very row is there twice"),
    (9006, "one of two under an id"),
    (9006, "quite another wording stands here"),
    (None, "a text that has no id"),
    (None, None),
    (-(2**63), "the least id of all"),
]


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition corpus, adding `COLLIDING_COLUMNS` populated only for even IDs."""
    docs_df = create_local_df(
        spark, rows, f"doc_id bigint, text string {extra_schema}"
    ).repartition(3)
    colliding_columns = {
        name: when(col("doc_id") % 2 == 0, name) for name in COLLIDING_COLUMNS
    }
    return docs_df.withColumns(colliding_columns)


def assert_columns_unchanged(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    for row in result_df.collect():
        is_populated = row.doc_id is not None and row.doc_id % 2 == 0
        assert all(
            row[name] == (name if is_populated else None) for name in COLLIDING_COLUMNS
        )


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute full-matrix Levenshtein distance to the text, or its best substring if `anywhere`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def generate_same_bucket_lines(num_pairs: int = 30) -> list[str]:
    """Generate permutations of the same words, each paired with a copy altered every fifth char."""
    stems = ("kal", "mon", "tir")
    suffixes = "abcdefgh"
    lines = []
    for seed in range(num_pairs):
        permutation = Random(seed).sample(
            [(stem, n) for stem in stems for n in range(8)], 24
        )
        for shift in (0, 1):
            lines.append(
                " ".join(
                    [
                        *(stem + suffixes[n - shift] for stem, n in permutation),
                        "and so on",
                    ]
                )
            )
    return lines


def generate_common_prefix_lines(num_pairs: int = 20) -> list[str]:
    """Generate lines with a common prefix, each paired with a copy with half its suffix changed."""
    prefix = generate_text(0, 30)[:100].strip()
    lines = []
    for seed in range(num_pairs):
        rng = Random(seed)
        suffix = [rng.choices(ascii_lowercase, k=4) for _ in range(14)]
        mutated_suffix = [
            [rng.choice(digits), b, rng.choice(digits), d] for _, b, _, d in suffix
        ]
        lines += [
            " ".join([prefix, *map("".join, variant)])
            for variant in (suffix, mutated_suffix)
        ]
    return lines
