"""SimHash and edit similarity, implemented as Spark expressions and aggregates."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    explode,
    get,
    greatest,
    java_method,
    least,
    levenshtein,
    lit,
    octet_length,
    position,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    sqrt,
    startswith,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

SIMHASH_BITS = 63
# Each long sum packs the counters for two hash bits into separate lanes. The upper lane has 30
# bits, and no string is long enough to hold the distinct words needed to overflow it.
LANE_BITS = 33
LANE_LOW_BITS_MASK = 1 + (1 << LANE_BITS)
# Words are pre-aggregated seven at a time, using one octal digit as the counter for each hash bit.
DIGIT_BITS, WORDS_PER_ROW = 3, 7
DIGIT_LOW_BITS_MASK = sum(1 << bit for bit in range(0, SIMHASH_BITS, DIGIT_BITS))

PIECE_CHARS, ANCHOR_CHARS = 32, 16
# Edit distance is so expensive at this size and above that upper bounds are always checked first.
LONG_TEXT_BYTES = 2**12
# Unrelated texts need about two edits per three characters; a few extra characters add a margin.
CHARS_PER_EDIT = 1.5
CHARS_PER_SURPLUS = 0.9
SPARE_CHARS = 4
# Histograms bucket characters by code point modulo, for texts small enough to split into an array.
CHARACTER_KINDS, COUNTED_BYTES = 53, 2**16
# commons-lang3 ships with Spark. Its implementation is faster but counts non-BMP characters twice.
JAVA_LEVENSHTEIN_METHOD = (
    "org.apache.commons.lang3.StringUtils",
    "getLevenshteinDistance",
)
NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def _compute_partial_bit_counts(
    df: DataFrame, keys: Sequence[str], words_col: str
) -> DataFrame:
    """Return one row per chunk of distinct words, with its word count and packed set-bit counts."""
    size, start = F.size("features"), col("start")
    features_df = df.select(*keys, array_distinct(words_col).alias("features"))
    chunks_df = features_df.withColumn(
        "start", explode(sequence(lit(0), size, lit(WORDS_PER_ROW)))
    )

    hashes = {
        f"hash{n}": when(
            start + n < size, xxhash64(get("features", start + n))
        ).otherwise(0)
        for n in range(WORDS_PER_ROW)
    }
    bit_counts = {
        f"ones{shift}": sum(
            shiftright(name, shift).bitwiseAND(DIGIT_LOW_BITS_MASK) for name in hashes
        )
        for shift in range(DIGIT_BITS)
    }
    count = least(size - start, lit(WORDS_PER_ROW)).alias("count")
    return (
        chunks_df.withColumns(hashes)
        .withColumns(bit_counts)
        .select(*keys, count, *bit_counts)
    )


def with_simhash(df: DataFrame, keys: Sequence[str], words_col: str) -> DataFrame:
    """Return the unique `keys` and `simhash` (Charikar, 2002) of each row with at least one word.

    Each of the 63 bits is the majority value of that bit across the hashes of the distinct words.
    """
    word_count = F.sum("count")

    def compute_majority_bits(shift: int) -> Column:
        digits = shiftright(f"ones{shift % DIGIT_BITS}", shift - shift % DIGIT_BITS)
        bit_counts = F.sum(digits.bitwiseAND(WORDS_PER_ROW * LANE_LOW_BITS_MASK))
        lanes = bit_counts.bitwiseAND(2**LANE_BITS - 1), shiftright(
            bit_counts, LANE_BITS
        )
        lower, upper = (
            (lane > shiftright(word_count, 1)).cast("long") for lane in lanes
        )
        return shiftleft(lower.bitwiseOR(shiftleft(upper, LANE_BITS)), shift)

    simhash = reduce(
        lambda a, b: a.bitwiseOR(b), map(compute_majority_bits, range(LANE_BITS))
    )
    grouped = _compute_partial_bit_counts(df, keys, words_col).groupBy(*keys)
    hashed_df = grouped.agg(simhash.alias("simhash"), word_count.alias("voters"))
    return hashed_df.filter("voters > 0").drop("voters")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluated once. In a lambda, Spark re-evaluates every reference."""
    return transform(array(value), func)[0]


def _word_edit_upper_bound(one: Column, other: Column) -> Column:
    """Return a cheap upper bound on edit distance that is tight when words were only substituted.

    Words are compared by position, and each mismatch costs the longer word's length plus a space.
    """

    def substitution_cost(word: Column, other_word: Column) -> Column:
        max_length = greatest(F.length(word), F.length(other_word))
        return when(word == other_word, 0).otherwise(max_length + 1)

    edits = zip_with(split(one, " "), split(other, " "), substitution_cost)
    return aggregate(edits, lit(0).cast("long"), lambda acc, x: acc + x)


def _levenshtein_distance(one: Column, other: Column, *limit: Column) -> Column:
    """Return the Levenshtein distance in code points, or -1 if it exceeds the optional limit.

    Spark allows a Java method call in a filter, but not in a join condition.
    """
    java_distance = java_method(
        *map(lit, JAVA_LEVENSHTEIN_METHOD), one, other, *limit
    ).cast("int")
    spark_distance = call_function("levenshtein", one, other, *limit)
    return when(~concat(one, other).rlike(NON_BMP_PATTERN), java_distance).otherwise(
        spark_distance
    )


def is_within_distance(one: Column, other: Column, limit: Column) -> Column:
    """Like `is_within_edits`, but without checking bounds first. Best for short texts."""
    return _levenshtein_distance(one, other, limit.cast("int")) >= 0


def _is_within_chunked_bound(one: Column, other: Column, limit: Column) -> Column:
    """Check whether a chunkwise upper bound on the edit distance is within `limit`.

    The first text is split at fixed intervals, and the second at nearby matching anchor substrings.
    The sum of the chunk distances is an upper bound for any split, and is tight for similar texts.
    """

    def make_state(one_pos: Column, other_pos: Column, edits: Column) -> Column:
        return struct(
            one_pos.alias("one"), other_pos.alias("other"), edits.alias("edits")
        )

    def chunk_distance(pair: Column) -> Column:
        return when(pair[0] == pair[1], 0).otherwise(levenshtein(pair[0], pair[1]))

    def merge_chunk(state: Column, start: Column) -> Column:
        length = start - state["one"]
        left = substr(one, state["one"], length + ANCHOR_CHARS)
        right = substr(other, state["other"], 2 * length + ANCHOR_CHARS)

        def align_on_anchor(windows: Column) -> Column:
            anchor = substr(windows[0], length + 1)
            is_aligned = startswith(substr(windows[1], length + 1), anchor)
            offset = when(is_aligned, length).otherwise(
                position(anchor, windows[1]) - 1
            )
            edits = bind_once(
                array(F.left(windows[0], length), F.left(windows[1], offset)),
                chunk_distance,
            )
            next_state = make_state(
                start, state["other"] + offset, state["edits"] + edits
            )
            return when(contains(windows[1], anchor), next_state).otherwise(state)

        return bind_once(array(left, right), align_on_anchor)

    def finish(state: Column) -> Column:
        suffixes = substr(one, state["one"]), substr(other, state["other"])
        is_candidate = (state["one"] > 1) & (state["edits"] <= limit)
        return when(
            is_candidate, is_within_distance(*suffixes, limit - state["edits"])
        ).otherwise(False)

    step = greatest(lit(PIECE_CHARS), sqrt(octet_length(one) / 2).cast("int"))
    starts = sequence(lit(1), greatest(F.length(one) - ANCHOR_CHARS, lit(1)), step)
    return aggregate(starts, make_state(lit(1), lit(1), lit(0)), merge_chunk, finish)


def _prefix_or_suffix_exceeds_limit(
    one: Column, other: Column, edits: Column
) -> Column:
    """Check whether the distance between the texts' prefixes or suffixes alone exceeds `edits`.

    Trimming the same number of characters from the same end of both never increases their distance
    (Ukkonen, 1985). For speed, only enough is kept for unrelated texts to exceed the limit.
    """

    def exceeds_limit(lengths: Column) -> Column:
        min_length = array_min(lengths)
        length_diff = F.abs(lengths[0] - lengths[1])
        keep_chars = (CHARS_PER_EDIT * edits - CHARS_PER_SURPLUS * length_diff).cast(
            "long"
        ) + SPARE_CHARS
        trim_chars = greatest(min_length - keep_chars, lit(0)).cast("int")

        def check_affix(take: Callable[[Column, Column], Column]) -> Column:
            anchors_match = take(one, lit(ANCHOR_CHARS)) == take(
                other, lit(ANCHOR_CHARS)
            )
            affixes = array(
                take(one, lengths[0] - trim_chars), take(other, lengths[1] - trim_chars)
            )
            distance = bind_once(
                affixes, lambda pair: _levenshtein_distance(pair[0], pair[1])
            )
            return when((trim_chars == 0) | anchors_match, False).otherwise(
                distance > edits
            )

        return check_affix(F.left) | check_affix(F.right)

    return bind_once(array(F.length(one), F.length(other)), exceeds_limit)


def build_character_histogram(text: Column) -> Column:
    """Return the character count per bucket, or null if the text exceeds `COUNTED_BYTES`."""

    def count_buckets(buckets: Column) -> Column:
        def count_bucket(bucket: Column) -> Column:
            return octet_length(buckets) - octet_length(
                replace(buckets, F.char(bucket))
            )

        return transform(sequence(lit(0), lit(CHARACTER_KINDS - 1)), count_bucket)

    buckets = transform(
        split(text, ""), lambda char: F.char(F.ascii(char) % CHARACTER_KINDS)
    )
    return when(
        octet_length(text) <= COUNTED_BYTES,
        bind_once(array_join(buckets, ""), count_buckets),
    )


def edit_distance_lower_bound(
    histogram: Column, other_histogram: Column, length_diff: Column
) -> Column:
    """Return a lower bound on the edit distance of two texts whose lengths differ by `length_diff`.

    An edit removes at most one character and adds at most one, so each excess character in the
    longer text's histogram (see `build_character_histogram`) requires a separate edit.
    """
    count_diffs = zip_with(
        histogram, other_histogram, lambda count, other: F.abs(count - other)
    )
    total_diff = aggregate(count_diffs, length_diff, lambda acc, x: acc + x)
    return coalesce(shiftright(total_diff, 1), length_diff)


def is_within_edits(one: Column, other: Column, edits: Column) -> Column:
    """Check whether the Levenshtein distance between two texts is at most `edits`."""
    is_long = octet_length(one) >= LONG_TEXT_BYTES
    exceeds_limit = _prefix_or_suffix_exceeds_limit(one, other, edits)
    return (
        when(F.abs(F.length(one) - F.length(other)) > edits, False)
        .when(_word_edit_upper_bound(one, other) <= edits, True)
        .when(~is_long & exceeds_limit, False)
        .when(_is_within_chunked_bound(one, other, edits), True)
        .when(is_long & exceeds_limit, False)
        .otherwise(is_within_distance(one, other, edits))
    )


def is_within_edits_if_unlikely(one: Column, other: Column, edits: Column) -> Column:
    """Equivalent to `is_within_edits`, but faster when most pairs do not match."""
    return (
        when(octet_length(one) >= LONG_TEXT_BYTES, is_within_edits(one, other, edits))
        .when(F.abs(F.length(one) - F.length(other)) > edits, False)
        .when(_prefix_or_suffix_exceeds_limit(one, other, edits), False)
        .otherwise(is_within_distance(one, other, edits))
    )
