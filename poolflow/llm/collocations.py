"""Mine collocations per language: phrases whose words co-occur far more often than by chance."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from poolflow.errors import InvalidInputError
from poolflow.functions.numbers import integer_divide
from poolflow.llm.documents import text_or_empty
from poolflow.llm.stripes import (
    SLICE_OCCURRENCES,
    count_stripes,
    get_frequent_extensions,
    summarize_prefixes,
)
from poolflow.operators.joins import skew_aware_join
from poolflow.session import get_shuffle_partitions
from poolflow.sources.scratch import materialize

UNDETERMINED_LANG = "und"
SCORE_SCALE = 1_000_000
# With this type, a squared count times SCORE_SCALE just fits Spark's maximum decimal precision.
EXACT_COUNT_TYPE = "decimal(16, 0)"
LISTS_PER_MERGE = 64


@dataclass(frozen=True)
class PhraseConfig:
    """Thresholds for candidate phrases: 2 to `max_words` words, at least `least_count` occurrences.

    A candidate is subsumed if a longer one containing it has at least `subsumed_percent` percent of
    its count.
    """

    max_words: int = 3
    least_count: int = 10
    subsumed_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.least_count < 1 or self.subsumed_percent < 0:
            raise InvalidInputError(
                f"need 2 words or more, a positive count and a share: {self}"
            )


def _subphrase(words: Column) -> Column:
    """Return the first `words` words of `phrase`, counting from the end if `words` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), words)


def _drop_subsumed(
    candidates: DataFrame, summaries: DataFrame, percent: int
) -> DataFrame:
    # Counts never increase as a phrase grows, so checking one-word extensions is sufficient.
    suffixes = candidates.filter("words > 2").select(
        "lang", _subphrase(1 - col("words")), "a"
    )
    extension_counts = (
        summaries.select("lang", col("prefix").alias("phrase"), "best")
        .union(suffixes)
        .groupBy("lang", "phrase")
        .agg(F.max("best").alias("best"))
    )
    is_subsumed = (100 * col("best") >= percent * col("a")).eqNullSafe(True)
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed)
        .drop("best")
    )


def _score_candidates(candidates: DataFrame, summaries: DataFrame) -> DataFrame:
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    for side, words in {"l": col("cut"), "r": col("cut") - col("words")}.items():
        totals = summaries.select("lang", "prefix", col("total").alias(side))
        splits = skew_aware_join(
            splits.withColumn("prefix", _subphrase(words)), totals, ["lang", "prefix"]
        )
    phrase_count, left_count, right_count = (
        col(name).cast(EXACT_COUNT_TYPE) for name in "alr"
    )
    score = integer_divide(
        phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    weakest_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, top_k: int) -> DataFrame:
    """Rank each language's top phrases, merging partial top-k lists to keep partitions small."""
    num_buckets = get_shuffle_partitions(scored.sparkSession)
    while True:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), num_buckets))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        scored = scored.withColumn("rank", rank.cast("bigint")).filter(
            col("rank") <= top_k
        )
        if num_buckets == 1:
            return scored
        num_buckets = math.ceil(num_buckets / LISTS_PER_MERGE)


def mine_collocations(
    docs: DataFrame,
    top_k: int,
    rule: PhraseConfig = PhraseConfig(),
    slice_occurrences: int = SLICE_OCCURRENCES,
) -> DataFrame:
    """Return the `top_k` non-subsumed candidate phrases per `lang`, with `rank` and `score`.

    Texts of any length are lowercased (A-Z only), split into segments at `.,;:!?` and line breaks,
    and tokenized on spaces and tabs. `a` counts a `phrase` within segments, including overlaps, and
    `n` is the language's total word count. For a split of the phrase in two, `l` and `r` count the
    left and right parts, and the score is exactly floor(1,000,000 * a^2 / (l * r)). The split with
    the lowest score is used, or the first on a tie. Phrases are ranked by score, then count, then
    UTF-8 byte order.

    A null language becomes 'und'. Null and empty texts have no words, and a language without
    candidates produces no rows. IDs are ignored, so duplicate rows are counted each time.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED_LANG))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    stripes = count_stripes(texts, rule.max_words, rule.least_count, slice_occurrences)
    summaries = materialize(
        summarize_prefixes(stripes).filter(col("total") >= rule.least_count)
    )

    phrases = get_frequent_extensions(stripes.filter("prefix != ''")).withColumnRenamed(
        "count", "a"
    )
    candidates = phrases.withColumn("words", size(split("phrase", " ")))
    filtered = _drop_subsumed(candidates, summaries, rule.subsumed_percent)
    word_totals = summaries.filter("prefix = ''").select(
        "lang", col("total").alias("n")
    )
    ranked = skew_aware_join(
        _rank_top_phrases(_score_candidates(filtered, summaries), top_k),
        word_totals,
        ["lang"],
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
